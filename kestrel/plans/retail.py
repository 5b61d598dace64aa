"""Retail invoice-line jobs: rankings, rollups, per-invoice and per-customer summaries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import hour_start, hours_between, parse_invoice_date, parse_invoice_ts
from kestrel.operators import windows
from kestrel.sources.retail import (
    LINE_IDENTITY,
    line_value,
    parse_retail_csv,
    read_retail_lines,
    valid_csv_lines,
    with_invoice_ts,
)
from kestrel.sources.tables import read_table

# DuckDB expression for the invoice time text read as M/d/yyyy H:mm.
DUCK_INVOICE_TS = (
    "(CASE WHEN regexp_matches(invoice_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$') "
    "THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END)"
)


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed invoice lines of a table folder."""
    return read_retail_lines(spark, f"{tables_dir.rstrip('/')}/retail_lines.parquet")


# ---------------------------------------------------------------- ranking


def known_purchase_days(lines: DataFrame) -> DataFrame:
    """Lines of known customers as (customer_id, date, quantity).

    Lines with an unreadable date keep a NULL date and form one group per customer.
    """
    return lines.where(F.col("customer_id").isNotNull()).select(
        "customer_id", parse_invoice_date(F.col("invoice_date")).alias("date"), "quantity"
    )


def rank_purchases(known: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """Rank each customer's lines of a day by quantity, three ways, with the day's maximum.

    Lines of one customer, day and quantity are alike here, so they are counted before the shuffle
    and only the counts are ranked. Each count is then written out as rows again, in chunks of at
    most ``chunk_rows`` that are spread over all tasks.
    """
    counts = known.groupBy("customer_id", "date", "quantity").agg(F.count(F.lit(1)).alias("lines"))
    day = Window.partitionBy("customer_id", "date")
    falling = day.orderBy(F.desc("quantity"))
    ranked = counts.select(
        "customer_id",
        "date",
        "quantity",
        "lines",
        (F.sum("lines").over(falling) - F.col("lines") + 1).alias("first_row"),
        F.dense_rank().over(falling).alias("quantity_dense_rank"),
        F.max("quantity").over(day).alias("max_quantity"),
    )
    chunks = ranked.withColumn("chunk", F.explode(F.expr(f"sequence(0L, lines - 1L, {chunk_rows}L)")))
    spread = chunks.hint("rebalance")
    last = F.least(F.col("chunk") + chunk_rows, F.col("lines")) - 1
    return spread.select(
        "customer_id",
        "date",
        "quantity",
        F.col("first_row").cast("int").alias("quantity_rank"),
        "quantity_dense_rank",
        F.explode(F.sequence((F.col("first_row") + F.col("chunk")).cast("int"), (F.col("first_row") + last).cast("int"))).alias("row_number"),
        "max_quantity",
    )


def purchase_ranking_of(lines: DataFrame) -> DataFrame:
    """Daily quantity ranking per customer of any invoice-line DataFrame."""
    return rank_purchases(known_purchase_days(lines))


def purchase_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quantity ranking per customer over the declared-type lines, read once."""
    return purchase_ranking_of(lines_of(spark, tables_dir))


class PurchaseReports(NamedTuple):
    pair_counts: DataFrame
    invoice_stats: DataFrame
    ranking: DataFrame


@contextmanager
def purchase_reports(lines: DataFrame) -> Iterator[PurchaseReports]:
    """Line counts per invoice and customer, mean quantities per invoice and the daily ranking.

    All three read one cached copy of the columns they need. It is released at
    the end of the ``with`` block, so run or write the reports inside it.
    """
    loaded = lines.select("invoice_no", "customer_id", "invoice_date", "quantity").persist()
    try:
        yield PurchaseReports(
            count_invoice_customers(loaded), average_invoice_quantities(loaded), purchase_ranking_of(loaded)
        )
    finally:
        loaded.unpersist()


PURCHASE_RANKING_SQL = f"""
SELECT customer_id, CAST({DUCK_INVOICE_TS} AS DATE) AS date, quantity,
       CAST(rank() OVER w AS INTEGER) AS quantity_rank,
       CAST(dense_rank() OVER w AS INTEGER) AS quantity_dense_rank,
       CAST(row_number() OVER w AS INTEGER) AS row_number,
       max(quantity) OVER (PARTITION BY customer_id, CAST({DUCK_INVOICE_TS} AS DATE)) AS max_quantity
FROM retail_lines
WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id, CAST({DUCK_INVOICE_TS} AS DATE) ORDER BY quantity DESC)
"""


# ---------------------------------------------------------------- grouped summaries


def count_invoice_customers(lines: DataFrame) -> DataFrame:
    """Lines per (invoice, customer) pair; a NULL customer is its own value."""
    return lines.groupBy("invoice_no", "customer_id").agg(F.count(F.lit(1)).alias("line_count"))


def invoice_customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (invoice, customer) pair of the typed lines."""
    return count_invoice_customers(lines_of(spark, tables_dir))


INVOICE_CUSTOMER_COUNTS_SQL = """
SELECT invoice_no, customer_id, count(*) AS line_count
FROM retail_lines GROUP BY invoice_no, customer_id
"""


def average_invoice_quantities(lines: DataFrame) -> DataFrame:
    """Per invoice, the number of quantities and their mean."""
    return lines.groupBy("invoice_no").agg(
        F.count("quantity").alias("quantity_count"),
        F.avg(F.col("quantity").cast("double")).alias("avg_quantity"),
    )


def invoice_quantity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice, the number of quantities and their mean over the typed lines."""
    return average_invoice_quantities(lines_of(spark, tables_dir))


INVOICE_QUANTITY_STATS_SQL = """
SELECT invoice_no, count(quantity) AS quantity_count, avg(quantity::DOUBLE) AS avg_quantity
FROM retail_lines GROUP BY invoice_no
"""


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per invoice: who, where, when, how many and how much."""
    lines = lines_of(spark, tables_dir)
    return lines.groupBy("invoice_no").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("country").alias("country"),
        F.min(parse_invoice_ts(F.col("invoice_date"))).alias("invoice_ts"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.round(F.sum(line_value()), 2).alias("total_value"),
        F.col("invoice_no").startswith("C").alias("cancelled"),
    )


INVOICE_TOTALS_SQL = f"""
SELECT invoice_no, max(customer_id) AS customer_id, max(country) AS country,
       min({DUCK_INVOICE_TS}) AS invoice_ts, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity,
       round(sum(quantity::DOUBLE * unit_price), 2) AS total_value,
       starts_with(invoice_no, 'C') AS cancelled
FROM retail_lines GROUP BY invoice_no
"""


def stock_quantity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity and line count per stock code (partial sums before the shuffle)."""
    return (
        lines_of(spark, tables_dir)
        .groupBy("stock_code")
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


STOCK_QUANTITY_TOTALS_SQL = """
SELECT stock_code, sum(quantity)::BIGINT AS total_quantity, count(*) AS line_count
FROM retail_lines GROUP BY stock_code
"""


def country_day_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotals by (country, day), by country, and the grand total."""
    lines = lines_of(spark, tables_dir).select(
        "country",
        parse_invoice_date(F.col("invoice_date")).alias("day"),
        "quantity",
        line_value().alias("value"),
    )
    return lines.rollup("country", "day").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.round(F.sum("value"), 2).alias("total_value"),
    )


COUNTRY_DAY_ROLLUP_SQL = f"""
SELECT country, day, CAST(grouping(country, day) AS INTEGER) AS level,
       count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       round(sum(value), 2) AS total_value
FROM (SELECT country, CAST({DUCK_INVOICE_TS} AS DATE) AS day, quantity,
             quantity::DOUBLE * unit_price AS value FROM retail_lines)
GROUP BY ROLLUP (country, day)
"""


def country_stock_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price for every subset of (country, stock code).

    ``grouping`` has bit 1 set when country is rolled up and bit 2 when the
    stock code is.
    """
    lines = lines_of(spark, tables_dir).select("country", "stock_code", "unit_price")
    return lines.cube("country", "stock_code").agg(
        (F.grouping("country") + F.grouping("stock_code") * 2).cast("int").alias("grouping"),
        F.avg("unit_price").alias("avg_price"),
        F.count(F.lit(1)).alias("line_count"),
    )


COUNTRY_STOCK_CUBE_SQL = """
SELECT country, stock_code,
       CAST(grouping(country) + 2 * grouping(stock_code) AS INTEGER) AS grouping,
       avg(unit_price) AS avg_price, count(*) AS line_count
FROM retail_lines GROUP BY CUBE (country, stock_code)
"""


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country and month.

    Sketches merge map-side, so a hot country never ships its customers.
    """
    month = F.trunc(parse_invoice_date(F.col("invoice_date")), "month")
    lines = lines_of(spark, tables_dir).select("country", month.alias("month"), "customer_id")
    return (
        lines.where(F.col("month").isNotNull())
        .groupBy("country", "month")
        .agg(F.approx_count_distinct("customer_id", rsd=0.01).alias("customers"))
    )


APPROX_DISTINCT_CUSTOMERS_SQL = f"""
SELECT country, date_trunc('month', CAST({DUCK_INVOICE_TS} AS DATE))::DATE AS month,
       count(DISTINCT customer_id) AS customers
FROM retail_lines WHERE {DUCK_INVOICE_TS} IS NOT NULL
GROUP BY 1, 2
"""


def quantity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of quantity per country.

    ``percentile_approx`` keeps a mergeable summary per group with relative
    rank error 1/10000 and always returns a value present in the data.
    """
    q = F.percentile_approx("quantity", [0.25, 0.5, 0.75, 0.99], 10000)
    return (
        lines_of(spark, tables_dir)
        .groupBy("country")
        .agg(q.alias("q"))
        .select(
            "country",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
            F.col("q")[3].alias("q99"),
        )
    )


def customers_buy_and_cancel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with both purchase and cancellation invoices (set intersection).

    Each side is reduced to distinct customers first (a partial aggregate), so
    a customer with a huge number of lines is one row per task before the
    intersection's join.
    """
    lines = lines_of(spark, tables_dir).where(F.col("customer_id").isNotNull())
    cancel = F.col("invoice_no").startswith("C")
    buyers = lines.where(~cancel).select("customer_id").distinct()
    cancellers = lines.where(cancel).select("customer_id").distinct()
    return buyers.intersect(cancellers)


CUSTOMERS_BUY_AND_CANCEL_SQL = """
SELECT customer_id FROM retail_lines WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')
INTERSECT
SELECT customer_id FROM retail_lines WHERE customer_id IS NOT NULL AND starts_with(invoice_no, 'C')
"""


def customer_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the typed lines and of the valid landed CSV lines.

    Both sources are tagged, unioned as a bag and counted per customer.
    """
    typed = lines_of(spark, tables_dir).select(
        "customer_id", F.lit(1).alias("typed"), F.lit(0).alias("csv")
    )
    csv = valid_csv_lines(parse_retail_csv(read_table(spark, tables_dir, "retail_csv_lines"))).select(
        "customer_id", F.lit(0).alias("typed"), F.lit(1).alias("csv")
    )
    bag = typed.unionByName(csv).where(F.col("customer_id").isNotNull())
    return bag.groupBy("customer_id").agg(
        F.sum("typed").cast("bigint").alias("rows_typed"),
        F.sum("csv").cast("bigint").alias("rows_csv"),
    )


def line_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label lines by the first matching case; lines matching none are dropped."""
    # Stock codes of postage, manual, discount, dotcom, adjustment and carriage lines.
    service_codes = ["POST", "M", "D", "DOT", "ADJ", "C2"]
    kind = (
        F.when(F.col("invoice_no").startswith("C"), "cancel")
        .when(F.col("stock_code").isin(service_codes), "service")
        .when(F.col("quantity") >= 1000, "bulk")
        .when(F.col("unit_price") == 0, "free")
    )
    lines = lines_of(spark, tables_dir).select(
        "invoice_no", "stock_code", "quantity", "unit_price", kind.alias("kind")
    )
    return lines.where(F.col("kind").isNotNull())


LINE_KINDS_SQL = """
SELECT * FROM (
  SELECT invoice_no, stock_code, quantity, unit_price,
         CASE WHEN starts_with(invoice_no, 'C') THEN 'cancel'
              WHEN stock_code IN ('POST', 'M', 'D', 'DOT', 'ADJ', 'C2') THEN 'service'
              WHEN quantity >= 1000 THEN 'bulk'
              WHEN unit_price = 0 THEN 'free' END AS kind
  FROM retail_lines) WHERE kind IS NOT NULL
"""


def country_region_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach a sales region from a fixed, eleven-row lookup shipped to every task."""
    # Sales regions by country; any other country is 'europe_other'.
    regions = [
        ("United Kingdom", "home"),
        ("Eire", "home"),
        ("Channel Islands", "home"),
        ("USA", "overseas"),
        ("Canada", "overseas"),
        ("Brazil", "overseas"),
        ("Australia", "overseas"),
        ("Japan", "overseas"),
        ("Singapore", "overseas"),
        ("Hong Kong", "overseas"),
        ("RSA", "overseas"),
    ]
    lookup = spark.createDataFrame(regions, "country string, region string")
    lines = lines_of(spark, tables_dir).select("invoice_no", "stock_code", "country")
    return lines.join(F.broadcast(lookup), "country", "left").select(
        "invoice_no",
        "stock_code",
        "country",
        F.coalesce(F.col("region"), F.lit("europe_other")).alias("region"),
    )


COUNTRY_REGION_LOOKUP_SQL = """
SELECT invoice_no, stock_code, country,
       CASE WHEN country IN ('United Kingdom', 'Eire', 'Channel Islands') THEN 'home'
            WHEN country IN ('USA', 'Canada', 'Brazil', 'Australia', 'Japan', 'Singapore',
                             'Hong Kong', 'RSA') THEN 'overseas'
            ELSE 'europe_other' END AS region
FROM retail_lines
"""


# ---------------------------------------------------------------- per-customer and top rows


def customer_first_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known customer's earliest line, with a full tie-break order."""
    lines = with_invoice_ts(lines_of(spark, tables_dir)).where(
        F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()
    )
    picked = windows.best_row_per_group(
        lines.select(
            "customer_id",
            "invoice_ts",
            "invoice_no",
            "stock_code",
            "quantity",
            "unit_price",
            "country",
            "received_at",
        ),
        ["customer_id"],
        [
            F.col("invoice_ts"),
            F.col("invoice_no"),
            F.col("stock_code"),
            F.col("quantity"),
            F.col("unit_price"),
            F.col("received_at"),
        ],
    )
    return picked.select(
        "customer_id", "invoice_ts", "invoice_no", "stock_code", "quantity", "unit_price", "country"
    )


CUSTOMER_FIRST_INVOICE_SQL = f"""
SELECT customer_id, invoice_ts, invoice_no, stock_code, quantity, unit_price, country FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY invoice_ts, invoice_no, stock_code,
                               quantity, unit_price, received_at) AS rn
  FROM (SELECT *, {DUCK_INVOICE_TS} AS invoice_ts FROM retail_lines)
  WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL)
WHERE rn = 1
"""


def customer_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total and mean of invoice value per customer, invoice by invoice.

    Lines are summed per invoice first, so only invoices are ordered. Ordinary
    customers use one window; a customer proven very busy has its invoices
    summed per day in parallel, with earlier days' totals added from a
    per-day table, so that customer is not one task. A line whose own time is
    written in another form still counts toward its invoice; an invoice without
    any readable time is left out.
    """
    lines = with_invoice_ts(lines_of(spark, tables_dir)).where(F.col("customer_id").isNotNull())
    invoices = (
        lines.groupBy("customer_id", "invoice_no")
        .agg(F.min("invoice_ts").alias("invoice_ts"), F.sum(line_value()).alias("invoice_value"))
        .where(F.col("invoice_ts").isNotNull())
    )
    running = windows.running_totals(
        invoices.withColumn("_day", F.to_date("invoice_ts")),
        ["customer_id"],
        "_day",
        [F.col("_day"), F.col("invoice_ts"), F.col("invoice_no")],
        "invoice_value",
        sum_col="running_value",
        count_col="_invoices",
    )
    return running.select(
        "customer_id",
        "invoice_no",
        "invoice_ts",
        "invoice_value",
        "running_value",
        (F.col("running_value") / F.col("_invoices")).alias("running_avg"),
    )


CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT customer_id, invoice_no, invoice_ts, invoice_value,
       sum(invoice_value) OVER w AS running_value, avg(invoice_value) OVER w AS running_avg
FROM (SELECT customer_id, invoice_no, min(invoice_ts) AS invoice_ts,
             sum(quantity::DOUBLE * unit_price) AS invoice_value
      FROM (SELECT *, {DUCK_INVOICE_TS} AS invoice_ts FROM retail_lines)
      WHERE customer_id IS NOT NULL
      GROUP BY customer_id, invoice_no HAVING min(invoice_ts) IS NOT NULL)
WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_ts, invoice_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def largest_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one line with the largest quantity * unit_price, found without sorting."""
    lines = lines_of(spark, tables_dir).withColumn("value", line_value())
    cols = ["invoice_no", "stock_code", "quantity", "unit_price", "customer_id", "country", "received_at", "value"]
    order = F.struct(-F.col("value"), F.col("invoice_no"), F.col("stock_code"), F.col("received_at"))
    best = lines.agg(F.min_by(F.struct(*cols), order).alias("best"))
    return best.where(F.col("best").isNotNull()).select(*[F.col(f"best.{c}").alias(c) for c in cols])


LARGEST_LINE_SQL = """
SELECT invoice_no, stock_code, quantity, unit_price, customer_id, country, received_at,
       quantity::DOUBLE * unit_price AS value
FROM retail_lines
ORDER BY value DESC, invoice_no, stock_code, received_at LIMIT 1
"""


def max_quantity_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line holding the table's largest quantity (ties kept)."""
    lines = lines_of(spark, tables_dir).select(
        "invoice_no", "stock_code", "quantity", "customer_id", "received_at"
    )
    return windows.ties_for_best(lines, [], "quantity", largest=True)


MAX_QUANTITY_TIES_SQL = """
SELECT invoice_no, stock_code, quantity, customer_id, received_at FROM retail_lines
WHERE quantity = (SELECT max(quantity) FROM retail_lines)
"""


def top_k_quantities(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k largest and k smallest quantities, duplicates kept.

    Each side is a ``TakeOrderedAndProject``: every task keeps its own k best
    and only those k per task reach the final merge.
    """
    q = lines_of(spark, tables_dir).select("quantity")
    top = q.orderBy(F.desc("quantity")).limit(k).withColumn("side", F.lit("top"))
    bottom = q.orderBy(F.asc("quantity")).limit(k).withColumn("side", F.lit("bottom"))
    both = top.unionByName(bottom)
    order = F.when(F.col("side") == "top", -F.col("quantity")).otherwise(F.col("quantity"))
    position = F.row_number().over(Window.partitionBy("side").orderBy(order))
    return both.select("side", position.alias("position"), "quantity")


TOP_K_QUANTITIES_SQL = """
SELECT side, CAST(position AS INTEGER) AS position, quantity FROM (
  SELECT 'top' AS side, row_number() OVER (ORDER BY quantity DESC) AS position, quantity FROM retail_lines
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY quantity ASC), quantity FROM retail_lines)
WHERE position <= 20
"""


def top_products_per_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per country, the stock codes with the k largest sold quantities, ties kept.

    Quantities are summed per (country, stock code) first; the rank filter is
    applied per task before the window's shuffle (window group limit).
    """
    sold = lines_of(spark, tables_dir).where(
        ~F.col("invoice_no").startswith("C") & (F.col("quantity") > 0)
    )
    totals = sold.groupBy("country", "stock_code").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity")
    )
    rank = F.rank().over(Window.partitionBy("country").orderBy(F.desc("total_quantity")))
    return totals.withColumn("rank", rank).where(F.col("rank") <= k)


TOP_PRODUCTS_PER_COUNTRY_SQL = """
SELECT country, stock_code, total_quantity, CAST(rank AS INTEGER) AS rank FROM (
  SELECT country, stock_code, total_quantity,
         rank() OVER (PARTITION BY country ORDER BY total_quantity DESC) AS rank
  FROM (SELECT country, stock_code, sum(quantity)::BIGINT AS total_quantity FROM retail_lines
        WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0 GROUP BY country, stock_code))
WHERE rank <= 10
"""


def customer_lookup(spark: SparkSession, tables_dir: str, customer_id: int = 17850) -> DataFrame:
    """All lines of one customer; the equality is pushed into the Parquet scan."""
    return (
        lines_of(spark, tables_dir)
        .where(F.col("customer_id") == F.lit(customer_id).cast("bigint"))
        .select("invoice_no", "stock_code", "quantity", "unit_price", "invoice_date")
    )


CUSTOMER_LOOKUP_SQL = """
SELECT invoice_no, stock_code, quantity, unit_price, invoice_date FROM retail_lines
WHERE customer_id = 17850
"""


def first_arrivals(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n lines in arrival order, numbered 1..n."""
    order = [F.col(c) for c in ["received_at", "invoice_no", "stock_code", "quantity", "unit_price"]]
    first = (
        lines_of(spark, tables_dir)
        .select("invoice_no", "stock_code", "quantity", "unit_price", "received_at")
        .orderBy(*order)
        .limit(n)
    )
    position = F.row_number().over(Window.orderBy(*order))
    return first.select(
        position.alias("position"), "invoice_no", "stock_code", "quantity", "received_at"
    )


FIRST_ARRIVALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY received_at, invoice_no, stock_code, quantity, unit_price) AS INTEGER)
         AS position, invoice_no, stock_code, quantity, received_at
FROM retail_lines
ORDER BY received_at, invoice_no, stock_code, quantity, unit_price LIMIT 20
"""


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line, keeping the earliest arrival.

    Grouping compares NULLs as equal; the partial ``min`` collapses copies
    before the shuffle, so a line with many copies costs one row per task.
    """
    return (
        lines_of(spark, tables_dir)
        .groupBy(*LINE_IDENTITY)
        .agg(F.min("received_at").alias("received_at"))
    )


DEDUP_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       min(received_at) AS received_at
FROM retail_lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
"""


def late_lines_of(lines: DataFrame, allowed_hours: int = 24) -> DataFrame:
    """Lines that arrive more than ``allowed_hours`` after their hourly window closes."""
    ts = with_invoice_ts(lines).where(F.col("invoice_ts").isNotNull())
    ts = ts.withColumn("_window_end", hour_start(F.col("invoice_ts")) + F.expr("INTERVAL 1 HOUR"))
    late = ts.where(
        F.col("received_at") > F.col("_window_end") + F.make_dt_interval(F.lit(0), F.lit(allowed_hours))
    )
    return late.select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "country",
        "invoice_ts",
        "received_at",
        hours_between(F.col("_window_end"), F.col("received_at")).alias("delay_hours"),
    )


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines that arrive too late for their hourly window."""
    return late_lines_of(lines_of(spark, tables_dir))


LATE_LINES_SQL = f"""
SELECT invoice_no, stock_code, customer_id, country, invoice_ts, received_at,
       epoch_us(received_at - window_end) / 3600000000.0 AS delay_hours
FROM (SELECT *, date_trunc('hour', invoice_ts) + INTERVAL 1 HOUR AS window_end
      FROM (SELECT *, {DUCK_INVOICE_TS} AS invoice_ts FROM retail_lines) WHERE invoice_ts IS NOT NULL)
WHERE received_at > window_end + INTERVAL 24 HOUR
"""


def sorted_by_customer(spark: SparkSession, tables_dir: str, *, total: bool = True) -> DataFrame:
    """Lines ordered by customer (NULL first), then arrival.

    ``total=True`` range-partitions for a global order; ``total=False`` only
    sorts inside each existing partition, with no shuffle.
    """
    lines = lines_of(spark, tables_dir)
    order = [F.col("customer_id").asc_nulls_first(), F.col("received_at").asc()]
    return lines.orderBy(*order) if total else lines.sortWithinPartitions(*order)


def global_view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the lines as session and global views; query the global one from a new session."""
    lines = lines_of(spark, tables_dir)
    lines.createOrReplaceTempView("retail_lines_view")
    lines.createOrReplaceGlobalTempView("retail_lines_global")
    other = spark.newSession()
    return other.sql(
        """
        SELECT country, count(*) AS line_count, count(DISTINCT customer_id) AS customers
        FROM global_temp.retail_lines_global GROUP BY country
        """
    )


GLOBAL_VIEW_QUERY_SQL = """
SELECT country, count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM retail_lines GROUP BY country
"""



def quantity_reduce(spark: SparkSession, tables_dir: str, seed: int = 10, slices: int | None = None) -> DataFrame:
    """Whole-table reductions of quantity: sum and maximum, a fold from ``seed``
    (applied once, so the result does not depend on partitioning), and the
    same fold through a user aggregate with separate update and merge steps.

    With ``slices=n`` the fold follows the per-slice rule of a partitioned
    fold instead: the seed is applied once in each of n logical slices and
    once more when the slices are merged (n + 1 times in all).
    """
    from kestrel.operators.udaf import MergeableAggregate

    def update(state: int, batch) -> int:
        return state + int(batch.iloc[:, 0].sum())

    folded = MergeableAggregate(
        zero=lambda: 0, reduce=update, merge=lambda a, b: a + b, finish=lambda s: s + seed, result_type="bigint"
    )
    lines = lines_of(spark, tables_dir).select("quantity")
    native = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("total_quantity"),
        F.max("quantity").alias("max_quantity"),
    ).withColumn("folded_total", F.col("total_quantity") + F.lit(seed * (slices + 1 if slices else 1)))
    merged = folded.apply(lines, [], ["quantity"], "aggregated_total")
    merged = merged.select(F.coalesce("aggregated_total", F.lit(seed)).cast("bigint").alias("aggregated_total"))
    one = F.lit(1).alias("_one")
    return native.select("*", one).join(merged.select("*", one), "_one").drop("_one")


QUANTITY_REDUCE_SQL = """
SELECT count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS total_quantity, max(quantity) AS max_quantity,
       (coalesce(sum(quantity), 0) + 10)::BIGINT AS folded_total, (coalesce(sum(quantity), 0) + 10)::BIGINT AS aggregated_total
FROM retail_lines
"""


def sorted_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines in a total order of a computed key: value (quantity * unit price) descending,
    then invoice, stock code and arrival. Range-partitioned sort, no single-task step."""
    lines = lines_of(spark, tables_dir).withColumn("value", line_value())
    return lines.orderBy(F.desc("value"), "invoice_no", "stock_code", "received_at")


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together on one invoice, with support, confidence both ways and lift."""
    lines = lines_of(spark, tables_dir).where(~F.col("invoice_no").startswith("C") & (F.col("quantity") > 0))
    items = lines.select("invoice_no", "stock_code").distinct()
    baskets = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        items.withColumnRenamed("stock_code", "item_a")
        .join(items.withColumnRenamed("stock_code", "item_b"), "invoice_no")
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    total = items.agg(F.count_distinct("invoice_no").alias("total"))
    a, b = (baskets.select(F.col("stock_code").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    return pairs.join(a, "item_a").join(b, "item_b").crossJoin(F.broadcast(total)).select(
        "item_a",
        "item_b",
        "baskets",
        F.expr("baskets / total").alias("support"),
        F.expr("baskets / n_a").alias("confidence_ab"),
        F.expr("baskets / n_b").alias("confidence_ba"),
        F.expr("(baskets / n_a) / (n_b / total)").alias("lift"),
    )


BASKET_PAIRS_SQL = """
WITH items AS (SELECT DISTINCT invoice_no, stock_code FROM retail_lines WHERE invoice_no NOT LIKE 'C%' AND quantity > 0),
sizes AS (SELECT stock_code, count(*) AS n FROM items GROUP BY 1),
total AS (SELECT count(DISTINCT invoice_no) AS t FROM items)
SELECT a.stock_code AS item_a, b.stock_code AS item_b, count(*) AS baskets, count(*) / any_value(t) AS support,
       count(*) / any_value(x.n) AS confidence_ab, count(*) / any_value(y.n) AS confidence_ba,
       (count(*) / any_value(x.n)) / (any_value(y.n) / any_value(t)) AS lift
FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
JOIN sizes x ON x.stock_code = a.stock_code JOIN sizes y ON y.stock_code = b.stock_code, total
GROUP BY 1, 2
"""
