"""Animal records: headerless ``name,size,age,alias`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.strings import to_int_strict

# Declared schema of an animal record.
ANIMAL_SCHEMA = "name string, size int, age int, alias string"


def parse_animal_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed animals: name and alias as written, size and age as space-trimmed integers or NULL."""
    f = F.split(F.col(line_col), ",", -1)

    def number(i: int):
        return to_int_strict(F.btrim(F.get(f, i), F.lit(" ")))

    return lines.select(
        "line_no",
        F.get(f, 0).alias("name"),
        number(1).alias("size"),
        number(2).alias("age"),
        F.get(f, 3).alias("alias"),
    )
