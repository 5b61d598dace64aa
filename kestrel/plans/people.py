"""People jobs over ``person_lines``, ``person_json`` and ``person_addresses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, StringType

from kestrel import sinks
from kestrel.functions.strings import split_keep_inner
from kestrel.operators import joins
from kestrel.operators.text import normalized_word
from kestrel.operators.udaf import mean_aggregate
from kestrel.operators.windows import best_row_per_group, ties_for_best
from kestrel.session import scratch_path, stable_path
from kestrel.sinks.versions import current, load_of, publish
from kestrel.sources import people as src
from kestrel.sources.tables import read_table

# DuckDB: people lines split on commas (trailing empty fields dropped) and typed.
DUCK_PEOPLE = """
people AS (
  SELECT line_no, f[1] AS name, TRY_CAST(trim(f[2]) AS INTEGER) AS age, f[3] AS role FROM (
    SELECT line_no, line,
           CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM person_lines)
  WHERE NOT regexp_matches(line, '^[\\x00-\\x20]*$')
    AND lower(coalesce(trim(f[2]), '')) <> 'age'
    AND len(f) >= 3 AND regexp_matches(trim(f[2]), '^[+-]?[0-9]+$')
    AND TRY_CAST(trim(f[2]) AS INTEGER) IS NOT NULL)
"""


# DuckDB: well-formed JSON people lines with their fields typed.
DUCK_JSON_PEOPLE = """
jp AS (
  SELECT line_no,
         CASE WHEN json_type(line, '$.address') = 'OBJECT'
              THEN {'town': line ->> '$.address.town', 'zip': line ->> '$.address.zip'} END AS address,
         TRY_CAST(line ->> '$.age' AS BIGINT) AS age,
         line ->> '$.favorite_color' AS favorite_color,
         line ->> '$.name' AS name,
         TRY_CAST(line ->> '$.salary' AS BIGINT) AS salary,
         CASE WHEN json_type(line, '$.tags') = 'ARRAY' THEN CAST(json_extract(line, '$.tags') AS VARCHAR[]) END AS tags
  FROM (SELECT line_no, CASE WHEN json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' THEN line END AS line
        FROM person_json)
  WHERE line IS NOT NULL)
"""


def people_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed people ``(line_no, name, age, role)``."""
    return src.valid_people(src.classify_person_lines(read_table(spark, tables_dir, "person_lines")))


# What the JSON people may say about a person; a file without a field gives NULL for it.
JSON_FIELDS = (
    "address struct<town: string, zip: string>, age bigint, favorite_color string, name string, salary bigint, tags array<string>"
)


def json_people_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed JSON people with an inferred schema."""
    return src.read_json_lines(read_table(spark, tables_dir, "person_json"), expected=JSON_FIELDS)


def parse_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed people; bad lines are published with a reason, see ``rejected_people``."""
    classified = src.classify_person_lines(read_table(spark, tables_dir, "person_lines"))
    rejected = {"person_lines": src.quarantined_people(classified)}
    publish(spark, stable_path(spark, "rejected/person_lines"), load_of(tables_dir), rejected)
    return src.valid_people(classified)


def rejected_people(spark: SparkSession) -> DataFrame:
    """Lines of people files that are neither blank, headers nor valid, with the reason and the load."""
    return current(spark, stable_path(spark, "rejected/person_lines"), "person_lines", "line_no bigint, line string, reason string")


PARSE_LINES_SQL = f"WITH {DUCK_PEOPLE} SELECT line_no, name, age, role FROM people"


def runtime_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people lines under an all-string schema built from 'name age role'."""
    return src.apply_runtime_schema(read_table(spark, tables_dir, "person_lines"), "name age role")


RUNTIME_SCHEMA_SQL = """
SELECT line_no, f[1] AS name, f[2] AS age, f[3] AS role FROM (
  SELECT line_no, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM person_lines)
WHERE NOT regexp_matches(line, '^[\\x00-\\x20]*$')
"""


def json_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON people with a schema inferred from the content; absent fields are NULL.

    Lines that are not complete JSON objects are published, see ``rejected_json``.
    """
    parsed = src.parse_json_lines(read_table(spark, tables_dir, "person_json"), expected=JSON_FIELDS)
    rejected = {"person_json": src.corrupt_json_lines(parsed)}
    publish(spark, stable_path(spark, "rejected/person_json"), load_of(tables_dir), rejected)
    return src.json_records(parsed)


def rejected_json(spark: SparkSession) -> DataFrame:
    """Lines of JSON people files that are not complete JSON objects, with their load."""
    return current(spark, stable_path(spark, "rejected/person_json"), "person_json", "line_no bigint, _corrupt_record string")


def json_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and favourite colour of the JSON people, written to fresh Parquet and read back."""
    folder = scratch_path(spark, "person-json-parquet")
    sinks.write_parquet(json_people_of(spark, tables_dir).select("name", "favorite_color"), folder)
    return spark.read.parquet(folder)


def average_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the non-NULL salaries, computed by a mergeable user aggregate."""
    people = json_people_of(spark, tables_dir)
    return mean_aggregate().apply(people, [], ["salary"], "average_salary")


AVERAGE_SALARY_SQL = f"WITH {DUCK_JSON_PEOPLE} SELECT avg(salary::DOUBLE) AS average_salary FROM jp"
JSON_READ_SQL = f"WITH {DUCK_JSON_PEOPLE} SELECT line_no, address, age, favorite_color, name, salary, tags FROM jp"
JSON_TO_PARQUET_SQL = f"WITH {DUCK_JSON_PEOPLE} SELECT name, favorite_color FROM jp"
CONFORM_SCHEMA_SQL = f"WITH {DUCK_JSON_PEOPLE} SELECT name, age FROM jp"
JSON_NULL_HANDLING_SQL = f"""
WITH {DUCK_JSON_PEOPLE}
SELECT line_no, name, age, age IS NOT NULL AS age_known, coalesce(favorite_color, 'unknown') AS color,
       (name IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND favorite_color IS NOT NULL) AS complete
FROM jp WHERE name IS NOT NULL
"""
JSON_AS_MAP_SQL = f"""
WITH {DUCK_JSON_PEOPLE}
SELECT line_no,
       MAP {{'name': name, 'age': CAST(age AS VARCHAR), 'salary': CAST(salary AS VARCHAR),
            'favorite_color': favorite_color}} AS fields,
       {{'name': name, 'age': age}} AS pair,
       'Name: ' || coalesce(name, 'null') || ', Age: ' || coalesce(CAST(age AS VARCHAR), 'null') AS text
FROM jp
"""


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON people bound by name to the record type (name string, age bigint)."""
    return src.conform(json_people_of(spark, tables_dir), "name string, age bigint")


def teens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People aged 13 to 19, selected by SQL over a session view."""
    people_of(spark, tables_dir).createOrReplaceTempView("kestrel_people")
    return spark.sql("SELECT line_no, name, age FROM kestrel_people WHERE age BETWEEN 13 AND 19")


TEENS_SQL = f"WITH {DUCK_PEOPLE} SELECT line_no, name, age FROM people WHERE age BETWEEN 13 AND 19"


def mean_age_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer mean age per exact name, truncated toward zero after sum and count."""
    sums = people_of(spark, tables_dir).groupBy("name").agg(
        F.sum(F.col("age").cast("bigint")).alias("age_sum"), F.count(F.lit(1)).alias("people")
    )
    return sums.withColumn("mean_age", F.expr("age_sum div people"))


MEAN_AGE_BY_NAME_SQL = f"""
WITH {DUCK_PEOPLE}
SELECT name, sum(age)::BIGINT AS age_sum, count(*) AS people, (sum(age)::BIGINT // count(*))::BIGINT AS mean_age
FROM people GROUP BY name
"""


def age_stats_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest and mean age and row count per exact name."""
    return people_of(spark, tables_dir).groupBy("name").agg(
        F.max("age").alias("max_age"),
        F.avg(F.col("age").cast("double")).alias("avg_age"),
        F.count(F.lit(1)).alias("people"),
    )


AGE_STATS_BY_NAME_SQL = f"""
WITH {DUCK_PEOPLE}
SELECT name, max(age) AS max_age, avg(age::DOUBLE) AS avg_age, count(*) AS people FROM people GROUP BY name
"""


def addresses_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_addresses")


def address_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person paired with every address recorded under the same exact name."""
    people = people_of(spark, tables_dir)
    return people.join(addresses_of(spark, tables_dir), "name").select(
        "line_no", "name", "age", "role", "address"
    )


ADDRESS_JOIN_SQL = f"""
WITH {DUCK_PEOPLE}
SELECT p.line_no, p.name, p.age, p.role, a.address FROM people p JOIN person_addresses a ON p.name = a.name
"""


def address_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each name on either side: its sorted ages and its sorted addresses."""
    return joins.cogroup(
        people_of(spark, tables_dir).select("name", "age"),
        addresses_of(spark, tables_dir).select("name", "address"),
        ["name"],
        "age",
        "address",
        left_name="ages",
        right_name="addresses",
    )


ADDRESS_COGROUP_SQL = f"""
WITH {DUCK_PEOPLE},
names AS (SELECT name FROM people UNION SELECT name FROM person_addresses),
ages AS (SELECT name, list_sort(list(age)) AS ages FROM people GROUP BY name),
addrs AS (SELECT name, list_sort(list(address), 'ASC', 'NULLS FIRST') AS addresses
          FROM person_addresses GROUP BY name)
SELECT n.name, coalesce(ages.ages, []::INTEGER[]) AS ages, coalesce(addrs.addresses, []::VARCHAR[]) AS addresses
FROM names n LEFT JOIN ages ON n.name = ages.name LEFT JOIN addrs ON n.name = addrs.name
"""


def attach_old_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person with the largest age over 100 found under the same name."""
    people = people_of(spark, tables_dir)
    old = people.where(F.col("age") > 100).groupBy("name").agg(F.max("age").alias("old_age"))
    return joins.join_by_key(people, old, ["name"]).select("line_no", "name", "age", "old_age")


ATTACH_OLD_AGE_SQL = f"""
WITH {DUCK_PEOPLE}
SELECT p.line_no, p.name, p.age, o.old_age FROM people p
JOIN (SELECT name, max(age) AS old_age FROM people WHERE age > 100 GROUP BY name) o ON p.name = o.name
"""


def role_town_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pairing of a known lower-cased role with a known town."""
    roles = people_of(spark, tables_dir).select(F.lower("role").alias("role")).distinct()
    towns = (
        addresses_of(spark, tables_dir)
        .where(F.col("address").isNotNull())
        .select(F.substring_index("address", ", ", -1).alias("town"))
        .distinct()
    )
    return joins.all_pairs(roles, towns)


ROLE_TOWN_PAIRS_SQL = f"""
WITH {DUCK_PEOPLE}
SELECT r.role, t.town FROM (SELECT DISTINCT lower(role) AS role FROM people) r,
  (SELECT DISTINCT CASE WHEN strpos(address, ', ') > 0
                        THEN regexp_extract(address, '^.*, (.*)$', 1) ELSE address END AS town
   FROM person_addresses WHERE address IS NOT NULL) t
"""


def name_role_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average age by (name, role), by name, and overall; level 0, 1 and 3."""
    return people_of(spark, tables_dir).rollup("name", "role").agg(
        F.grouping_id().cast("int").alias("level"),
        F.avg(F.col("age").cast("double")).alias("avg_age"),
        F.count(F.lit(1)).alias("people"),
    ).select("name", "role", "level", "avg_age", "people")


NAME_ROLE_ROLLUP_SQL = f"""
WITH {DUCK_PEOPLE}
SELECT name, role, CAST(grouping(name, role) AS INTEGER) AS level, avg(age::DOUBLE) AS avg_age, count(*) AS people
FROM people GROUP BY ROLLUP (name, role)
"""


def name_role_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average age for every subset of (name, role); level bit 1 = name rolled up, bit 2 = role."""
    return people_of(spark, tables_dir).cube("name", "role").agg(
        (F.grouping("name") + 2 * F.grouping("role")).cast("int").alias("level"),
        F.avg(F.col("age").cast("double")).alias("avg_age"),
        F.count(F.lit(1)).alias("people"),
    ).select("name", "role", "level", "avg_age", "people")


NAME_ROLE_CUBE_SQL = f"""
WITH {DUCK_PEOPLE}
SELECT name, role, CAST(grouping(name) + 2 * grouping(role) AS INTEGER) AS level,
       avg(age::DOUBLE) AS avg_age, count(*) AS people
FROM people GROUP BY CUBE (name, role)
"""


def dedup_name_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One person per (name, age): the first line."""
    people = people_of(spark, tables_dir)
    return best_row_per_group(people, ["name", "age"], [F.col("line_no")]).select(
        "line_no", "name", "age", "role"
    )


DEDUP_NAME_AGE_SQL = f"""
WITH {DUCK_PEOPLE}
SELECT line_no, name, age, role FROM (
  SELECT *, row_number() OVER (PARTITION BY name, age ORDER BY line_no) AS rn FROM people) WHERE rn = 1
"""


def oldest_per_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every oldest person per lower-cased role, and every holder of the overall maximum."""
    people = people_of(spark, tables_dir).withColumn("role", F.lower("role"))
    per_role = ties_for_best(people, ["role"], "age").withColumn("scope", F.lit("role"))
    overall = ties_for_best(people, [], "age").withColumn("scope", F.lit("all"))
    cols = ["scope", "line_no", "name", "age", "role"]
    return per_role.select(*cols).unionByName(overall.select(*cols))


OLDEST_PER_ROLE_SQL = f"""
WITH {DUCK_PEOPLE}, p AS (SELECT line_no, name, age, lower(role) AS role FROM people)
SELECT 'role' AS scope, line_no, name, age, role FROM p
WHERE age = (SELECT max(age) FROM p p2 WHERE p2.role IS NOT DISTINCT FROM p.role)
UNION ALL
SELECT 'all', line_no, name, age, role FROM p WHERE age = (SELECT max(age) FROM p)
"""


def field_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every comma-separated field of the raw people lines."""
    lines = read_table(spark, tables_dir, "person_lines")
    tokens = lines.select(F.explode(split_keep_inner(F.col("line"), ",")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


FIELD_TOKEN_COUNT_SQL = """
SELECT tok AS token, count(*) AS count FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ','), ',') END) AS tok FROM person_lines)
GROUP BY tok
"""


@pandas_udf(IntegerType())
def name_length(names):
    """Characters of each name (code points); NULL for NULL."""
    return names.str.len().astype("Int32")


@pandas_udf(IntegerType())
def age_plus_one(ages):
    """Age + 1; NULL for NULL."""
    return (ages.astype("Int64") + 1).astype("Int32")


@pandas_udf(StringType())
def label(names, ages):
    """'name:age'; NULL when either is NULL."""
    out = names.astype("string") + ":" + ages.astype("Int64").astype("string")
    return out.astype(object).where(out.notna(), None)


def udf_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User functions registered by name for SQL and applied directly as columns.

    Both forms are evaluated in the same pass over Arrow batches; a row where
    they disagree fails the job instead of a second comparison job.
    """
    spark.udf.register("name_length", name_length)
    spark.udf.register("age_plus_one", age_plus_one)
    spark.udf.register("label", label)
    people_of(spark, tables_dir).createOrReplaceTempView("kestrel_udf_people")
    by_sql = spark.sql(
        "SELECT line_no, name, age, name_length(name) AS name_length, age_plus_one(age) AS age_plus_one, "
        "label(name, age) AS label FROM kestrel_udf_people"
    )
    agree = (
        F.col("name_length").eqNullSafe(name_length("name"))
        & F.col("age_plus_one").eqNullSafe(age_plus_one("age"))
        & F.col("label").eqNullSafe(label("name", "age"))
    )
    checked = by_sql.where(F.assert_true(agree, "registered and direct user functions disagree").isNull())
    return checked.select("line_no", "name_length", "age_plus_one", "label")


UDF_LABELS_SQL = f"""
WITH {DUCK_PEOPLE}
SELECT line_no, CAST(length(name) AS INTEGER) AS name_length, age + 1 AS age_plus_one,
       name || ':' || CAST(age AS VARCHAR) AS label FROM people
"""


def name_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated piece of each name, empty pieces included."""
    people = people_of(spark, tables_dir).withColumn("_parts", F.split("name", " ", -1))
    return people.select(
        "line_no",
        F.posexplode("_parts").alias("position", "part"),
        F.get("_parts", 0).alias("first_part"),
        F.size("_parts").alias("part_count"),
    )


NAME_PARTS_SQL = f"""
WITH {DUCK_PEOPLE}
SELECT line_no, CAST(pos - 1 AS INTEGER) AS position, parts[pos] AS part, parts[1] AS first_part,
       CAST(len(parts) AS INTEGER) AS part_count
FROM (SELECT line_no, string_split(name, ' ') AS parts FROM people),
     LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS pos)
"""


def json_null_handling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL tests, first-non-NULL fill and complete-row flag on the JSON people."""
    people = json_people_of(spark, tables_dir).where(F.col("name").isNotNull())
    checked = ["name", "age", "salary", "favorite_color"]
    complete = F.lit(True)
    for c in checked:
        complete = complete & F.col(c).isNotNull()
    return people.select(
        "line_no",
        "name",
        "age",
        F.col("age").isNotNull().alias("age_known"),
        F.coalesce(F.col("favorite_color"), F.lit("unknown")).alias("color"),
        complete.alias("complete"),
    )


def json_as_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scalar JSON fields as a name-to-text map, a (name, age) struct and formatted text."""
    people = json_people_of(spark, tables_dir)
    fields = F.create_map(
        *[x for c in ["name", "age", "salary", "favorite_color"] for x in (F.lit(c), F.col(c).cast("string"))]
    )
    return people.select(
        "line_no",
        fields.alias("fields"),
        F.struct("name", "age").alias("pair"),
        F.format_string("Name: %s, Age: %s", F.col("name"), F.col("age")).alias("text"),
    )


def records_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the people file, gathered under the text before their first comma."""
    lines = read_table(spark, tables_dir, "person_lines")
    grouped = lines.groupBy(F.substring_index("line", ",", 1).alias("name")).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("records")
    )
    return grouped.select("name", F.size("records").cast("bigint").alias("record_count"), "records")


def age_outliers(spark: SparkSession, tables_dir: str, youngest: int = 0, oldest: int = 100) -> DataFrame:
    """People aged outside ``youngest`` to ``oldest``, with the share of such people under their name."""
    people = people_of(spark, tables_dir)
    unlikely = ~F.col("age").between(youngest, oldest)
    names = people.groupBy("name").agg(
        F.count(F.lit(1)).alias("name_people"), F.count_if(unlikely).alias("name_outliers")
    )
    return (
        people.where(unlikely)
        .join(names, "name")
        .select("line_no", "name", "age", "name_people", "name_outliers", F.expr("name_outliers / name_people").alias("outlier_share"))
    )


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per name from the people file, the JSON people and the address book.

    Names agree when they differ only in case or outer white space. All three sources are laid end to end and
    grouped once, so matches in one never multiply the rows of another.
    """
    name = normalized_word(F.col("name")).alias("name")
    file = people_of(spark, tables_dir).select(
        name, F.lit("file").alias("source"), F.col("age").cast("bigint").alias("age"), normalized_word(F.col("role")).alias("role")
    )
    json = json_people_of(spark, tables_dir).select(name, F.lit("json").alias("source"), F.col("age").cast("bigint").alias("age"), "salary")
    book = read_table(spark, tables_dir, "person_addresses").select(name, F.lit("book").alias("source"), "address")
    every = file.unionByName(json, allowMissingColumns=True).unionByName(book, allowMissingColumns=True)
    return every.where("name <> ''").groupBy("name").agg(
        F.count_if(F.col("source") == "file").alias("file_people"),
        F.count_if(F.col("source") == "json").alias("json_people"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("salary").alias("avg_salary"),
        F.array_sort(F.collect_set(F.when(F.col("role") != "", F.col("role")))).alias("roles"),
        F.array_sort(F.collect_set("address")).alias("addresses"),
    )


def _duck_clean(column: str) -> str:
    return f"lower(regexp_replace({column}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))"


PROFILES_SQL = f"""
WITH {DUCK_PEOPLE.strip()}, {DUCK_JSON_PEOPLE.strip()},
every AS (
  SELECT {_duck_clean('name')} AS name, 'file' AS source, age::BIGINT AS age, NULL::BIGINT AS salary, {_duck_clean('role')} AS role, NULL AS address FROM people
  UNION ALL SELECT {_duck_clean('name')}, 'json', age, salary, NULL, NULL FROM jp
  UNION ALL SELECT {_duck_clean('name')}, 'book', NULL, NULL, NULL, address FROM person_addresses)
SELECT name, count(*) FILTER (source = 'file') AS file_people, count(*) FILTER (source = 'json') AS json_people,
       min(age) AS min_age, max(age) AS max_age, avg(salary) AS avg_salary,
       coalesce(list_sort(list(DISTINCT role) FILTER (role <> '')), []) AS roles,
       coalesce(list_sort(list(DISTINCT address) FILTER (address IS NOT NULL)), []) AS addresses
FROM every WHERE name <> '' GROUP BY name
"""
