"""Retail invoice lines: the typed table and the landed CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import parse_invoice_ts
from kestrel.functions.strings import is_signed_integer

# Declared schema of the typed invoice lines.
RETAIL_LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date string, unit_price double, customer_id bigint, country string, "
    "received_at timestamp_ntz"
)
RETAIL_LINE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "received_at",
]
# Columns that identify a line; copies differ only in received_at.
LINE_IDENTITY = RETAIL_LINE_COLUMNS[:-1]

# Header row of the landed CSV files, and their field order.
RETAIL_CSV_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
RETAIL_CSV_FIELDS = RETAIL_CSV_HEADER.split(",")


def read_retail_lines(spark: SparkSession, path: str) -> DataFrame:
    """Typed invoice lines read with their declared schema."""
    return spark.read.schema(RETAIL_LINE_SCHEMA).parquet(path)


def line_value(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price as a double."""
    return F.col(quantity).cast("double") * F.col(unit_price)


def with_invoice_ts(lines: DataFrame) -> DataFrame:
    """Add ``invoice_ts``: the invoice time text read as M/d/yyyy H:mm, or NULL.

    A filter on times derived from it would repeat the parsing for each of their parts. It cannot pass a
    generator, so one that makes one row of each line has every text parsed once.
    """
    parsed = lines.withColumn("invoice_ts", parse_invoice_ts(F.col("invoice_date")))
    return parsed.select(*lines.columns, F.explode(F.array("invoice_ts")).alias("invoice_ts"))


# One CSV field after the comma before it: commas inside double quotes belong to the
# field. Possessive repeats never step back, so very long fields need no deep stack.
_CSV_FIELD = ',((?:[^,"]++|"[^"]*+"|")*+)'


def _unquote(field: Column) -> Column:
    """Strip enclosing double quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def parse_retail_csv(csv_lines: DataFrame) -> DataFrame:
    """Validate and type every landed CSV line.

    Returns one row per non-blank, non-header line with the typed fields, the
    line text (one trailing carriage return removed) and ``reason``: NULL for a
    valid line, else the first failed rule. Parsing is pure column expressions
    in a few steps (fields, then types, then the verdict), so it runs in the
    scan's tasks with no shuffle.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    staged = csv_lines.select("file_name", "line_no", text.alias("line")).where(
        (F.btrim(F.col("line"), F.lit(" \t")) != "") & (F.col("line") != RETAIL_CSV_HEADER)
    )
    # A filter on the typed columns would be moved ahead of the projections and repeat the split for
    # every use of a field. It cannot pass a generator, so two of these, of one row each, keep it behind.
    found = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_CSV_FIELD), 1)
    split = staged.select("*", F.explode(F.array(found)).alias("_fields"))
    texts = [_unquote(F.get(F.col("_fields"), i)).alias(f"_f{i}") for i in range(8)]
    fields = split.select("file_name", "line_no", "line", F.inline(F.array(F.struct(F.size("_fields").alias("_n"), *texts))))
    qty, date, price, cust = F.col("_f3"), F.col("_f4"), F.col("_f5"), F.col("_f6")
    price_ok = price.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    whole = F.when(cust.rlike(r"^[+-]?[0-9]+(\.0*)?\z"), F.regexp_replace(cust, r"\.0*\z", "").try_cast("bigint"))
    typed = fields.select(
        "file_name",
        "line_no",
        "line",
        "_n",
        F.col("_f0").alias("invoice_no"),
        F.col("_f1").alias("stock_code"),
        F.when(F.col("_f2") != "", F.col("_f2")).alias("description"),
        F.when(is_signed_integer(qty), qty.try_cast("int")).alias("quantity"),
        parse_invoice_ts(date).alias("invoice_ts"),
        F.when(price_ok, price.try_cast("double")).alias("unit_price"),
        whole.alias("customer_id"),
        ((cust == "") | whole.isNotNull()).alias("_cust_ok"),
        F.col("_f7").alias("country"),
    )
    reason = (
        F.when(F.col("_n") != 8, F.concat(F.lit("expected 8 fields, found "), F.col("_n").cast("string")))
        .when(F.col("quantity").isNull(), F.lit("Quantity is not an integer"))
        .when(F.col("unit_price").isNull(), F.lit("UnitPrice is not a decimal number"))
        .when(F.col("invoice_ts").isNull(), F.lit("InvoiceDate is not M/d/yyyy H:mm"))
        .when(~F.col("_cust_ok"), F.lit("CustomerID is not a whole number"))
    )
    return typed.select(
        "file_name",
        "line_no",
        "line",
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_ts",
        "unit_price",
        "customer_id",
        "country",
        reason.alias("reason"),
    )


RETAIL_CSV_COLUMNS = [
    "file_name",
    "line_no",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]


def valid_csv_lines(parsed: DataFrame) -> DataFrame:
    """Typed rows of the CSV lines that pass validation."""
    return parsed.where(F.col("reason").isNull()).select(*RETAIL_CSV_COLUMNS)


def invalid_csv_lines(parsed: DataFrame) -> DataFrame:
    """CSV lines that fail validation, with the first failed rule."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
