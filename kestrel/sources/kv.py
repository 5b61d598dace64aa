"""Key/value lines separated by U+0001, as loaded into a key/value table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.strings import to_int_strict

KV_SEPARATOR = "\u0001"


def parse_kv_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Split each line at the first U+0001 into ``key int`` and ``value string``.

    A key text that is not an optionally signed integer in int range gives a
    NULL key; a line without the separator has a NULL value.
    """
    line = F.col(line_col)
    at = F.instr(line, KV_SEPARATOR)
    key_text = F.when(at > 0, F.substring(line, F.lit(1), at - 1)).otherwise(line)
    value = F.when(at > 0, F.substring(line, at + 1, F.lit(2**31 - 1)))
    return lines.select(*keep, to_int_strict(key_text).alias("key"), value.alias("value"))
