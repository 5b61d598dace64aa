"""People records: comma-separated lines and JSON lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kestrel.functions.strings import CONTROL_AND_SPACE, split_keep_inner, to_int_strict


def _spaces_trimmed(col: Column) -> Column:
    return F.btrim(col, F.lit(" "))


def classify_person_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split ``name,age,role[,...]`` lines and classify each one.

    Adds ``kind``: ``blank``, ``header`` (second field is 'age' in any case and
    spacing), ``valid`` (three or more fields and an integer age) or
    ``invalid``; plus ``name``, ``age`` and ``role`` for valid lines and a
    ``reason`` for invalid ones. Trailing empty fields are dropped.
    """
    line = F.col(line_col)
    fields = split_keep_inner(line, ",")
    staged = lines.withColumn("_fields", fields)
    f = F.col("_fields")
    age_text = _spaces_trimmed(F.get(f, 1))
    age = to_int_strict(age_text)
    blank = F.btrim(line, F.lit(CONTROL_AND_SPACE)) == ""
    header = F.lower(age_text) == "age"
    kind = (
        F.when(blank, "blank")
        .when(header, "header")
        .when((F.size(f) >= 3) & age.isNotNull(), "valid")
        .otherwise("invalid")
    )
    reason = (
        F.when(F.size(f) < 3, F.concat(F.lit("expected 3 fields, found "), F.size(f).cast("string")))
        .when(age.isNull(), F.lit("age is not an integer"))
    )
    return staged.select(
        *[c for c in lines.columns],
        kind.alias("kind"),
        F.get(f, 0).alias("name"),
        age.alias("age"),
        F.get(f, 2).alias("role"),
        F.when(kind == "invalid", reason).alias("reason"),
    )


def valid_people(classified: DataFrame) -> DataFrame:
    """Typed people ``(line_no, name, age, role)`` from classified lines."""
    return classified.where(F.col("kind") == "valid").select("line_no", "name", "age", "role")


def quarantined_people(classified: DataFrame) -> DataFrame:
    """Lines that are neither blank, headers nor valid, with a reason."""
    return classified.where(F.col("kind") == "invalid").select("line_no", "line", "reason")


def apply_runtime_schema(lines: DataFrame, names: str, line_col: str = "line") -> DataFrame:
    """Apply an all-string schema built from space-separated ``names`` to comma lines.

    Column i takes field i (NULL when absent); extra fields are ignored and
    blank lines are skipped.
    """
    columns = names.split()
    schema = StructType.fromDDL(", ".join(f"`{c}` string" for c in columns))
    f = split_keep_inner(F.col(line_col), ",")
    kept = lines.where(F.btrim(F.col(line_col), F.lit(CONTROL_AND_SPACE)) != "")
    return kept.select(
        "line_no", *[F.get(f, i).cast(field.dataType).alias(field.name) for i, field in enumerate(schema)]
    )


# A quoted field name, or the name of a type where a type stands.
_NAME_OR_TYPE = re.compile(r"`(?:[^`]|``)*`|(?:^|(?<=: )|(?<=ARRAY<))(?:VOID|OBJECT|DECIMAL\(\d+,\s*\d+\))")


def infer_json_schema(json_lines: DataFrame, line_col: str = "line") -> str:
    """Struct type (DDL) merging the schemas of all well-formed JSON objects, inferred on the cluster.

    Each line is parsed as a variant and the per-row schemas are merged by an
    aggregate; only the one resulting schema string reaches the Spark driver.
    Without any object the struct has no fields.
    """
    merged = (
        json_lines.where(F.ltrim(line_col).startswith("{"))
        .select(F.try_parse_json(F.col(line_col)).alias("v"))
        .agg(F.schema_of_variant_agg("v"))
        .first()[0]
    )
    if not merged or not merged.startswith("OBJECT<"):
        return "STRUCT<>"
    # Match the JSON reader's inference: fractional numbers are doubles and
    # fields seen only as null or empty arrays are strings.
    types = {"V": "STRING", "O": "STRUCT", "D": "DOUBLE"}
    return _NAME_OR_TYPE.sub(lambda found: types.get(found[0][0], found[0]), merged)


def parse_json_lines(json_lines: DataFrame, schema: str | None = None, line_col: str = "line", expected: str = "") -> DataFrame:
    """``(line_no, record, _corrupt_record)`` for every line, parsed with ``schema`` (inferred when omitted).

    ``_corrupt_record`` is the text of a line that is not one complete JSON
    object (truncated, empty, NULL or another kind of value), else NULL. If an object repeats
    a field, the last one counts. ``expected`` declares fields that every record has, NULL throughout
    where the content shows none.
    """
    ddl = schema or infer_json_schema(json_lines, line_col)
    ddl = ddl[len("STRUCT<") : -1] if ddl.upper().startswith("STRUCT<") else ddl
    fields = StructType.fromDDL(ddl) if ddl else StructType()
    absent = [field for field in (StructType.fromDDL(expected) if expected else []) if field.name not in fields.names]
    fields = StructType(sorted([*fields, *absent], key=lambda field: field.name)) if absent else fields
    if not len(fields):
        raise ValueError("the lines hold no JSON field, and none is expected")
    line = F.col(line_col)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    record = F.from_json(line, StructType([*fields.fields, StructField("_corrupt_record", StringType())]), options)
    parsed = json_lines.select("line_no", line.alias("_line"), record.alias("record"))
    whole = F.ltrim("_line").startswith("{") & F.col("record._corrupt_record").isNull()
    return parsed.select(
        "line_no",
        F.col("record").dropFields("_corrupt_record").alias("record"),
        F.when(~F.coalesce(whole, F.lit(False)), F.coalesce("_line", F.lit(""))).alias("_corrupt_record"),
    )


def read_json_lines(json_lines: DataFrame, schema: str | None = None, line_col: str = "line", expected: str = "") -> DataFrame:
    """Complete JSON objects as typed rows with their ``line_no``; an absent or null field is NULL."""
    return json_records(parse_json_lines(json_lines, schema, line_col, expected))


def json_records(parsed: DataFrame) -> DataFrame:
    """Typed rows of the parsed lines that are complete JSON objects."""
    return parsed.where("_corrupt_record is null").select("line_no", "record.*")


def corrupt_json_lines(parsed: DataFrame) -> DataFrame:
    """The parsed lines that are not, with their text."""
    return parsed.where("_corrupt_record is not null").select("line_no", "_corrupt_record")


def conform(df: DataFrame, schema: str | StructType, key: Sequence[str] = ()) -> DataFrame:
    """Bind columns to a record type by name, widening types; a missing column is an error."""
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [f.name for f in target if f.name not in df.columns]
    if missing:
        raise ValueError(f"record type names columns the data lacks: {missing}")
    return df.select(*key, *[F.col(f.name) for f in target]).to(
        StructType([*[df.schema[k] for k in key], *target.fields])
    )
