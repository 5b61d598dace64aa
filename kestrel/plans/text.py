"""Corpus jobs over ``text_lines`` (doc_id, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import sinks
from kestrel.functions.strings import collapse_whitespace
from kestrel.operators import text as ops
from kestrel.operators.windows import best_row_per_group
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table
from kestrel.sources.text import read_text_lines

# DuckDB list of a line's tokens split on single spaces: leading and inner empty
# tokens kept, trailing ones dropped, one empty token for an empty line.
DUCK_SPACE_TOKENS = (
    "(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END)"
)
# DuckDB: a token trimmed of characters U+0000..U+0020 and lower-cased.
DUCK_NORMALIZE = "lower(regexp_replace(tok, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))"

# Separator characters and stop words of the stop-word count.
STOPWORD_SEPARATORS = " ,.;:!?()&-"
STOP_WORDS = ["the", "and", "of", "a", "to", "in", "is", "it"]


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive token counts, split on single spaces, empty tokens included."""
    return ops.word_counts(corpus(spark, tables_dir))


WORD_COUNT_SQL = f"""
SELECT tok AS word, count(*) AS count
FROM (SELECT unnest({DUCK_SPACE_TOKENS}) AS tok FROM text_lines) GROUP BY tok
"""


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts after trimming and lower-casing; punctuation stays."""
    return ops.normalized_word_counts(corpus(spark, tables_dir))


WORD_COUNT_NORMALIZED_SQL = f"""
SELECT {DUCK_NORMALIZE} AS word, count(*) AS count
FROM (SELECT unnest({DUCK_SPACE_TOKENS}) AS tok FROM text_lines) GROUP BY 1
"""


def word_count_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts split on space and punctuation, without empties and stop words."""
    return ops.stopword_counts(corpus(spark, tables_dir), STOPWORD_SEPARATORS, STOP_WORDS)


WORD_COUNT_STOPWORDS_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT {DUCK_NORMALIZE} AS word
  FROM (SELECT unnest(regexp_split_to_array(line, '[ ,.;:!?()&\\-]')) AS tok FROM text_lines))
WHERE word <> '' AND word NOT IN ('the', 'and', 'of', 'a', 'to', 'in', 'is', 'it')
GROUP BY word
"""


def term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each word says about its document: often there, rare in the corpus."""
    lines = corpus(spark, tables_dir)
    words = ops.kept_words(lines, STOPWORD_SEPARATORS, STOP_WORDS, keep=["doc_id"])
    return ops.term_weights(words, "doc_id", lines.select("doc_id").distinct())


TERM_WEIGHTS_SQL = f"""
WITH words AS (
  SELECT doc_id, {DUCK_NORMALIZE} AS word
  FROM (SELECT doc_id, unnest(regexp_split_to_array(line, '[ ,.;:!?()&\\-]')) AS tok FROM text_lines)),
terms AS (
  SELECT doc_id, word, count(*) AS term_count FROM words
  WHERE word <> '' AND word NOT IN ('the', 'and', 'of', 'a', 'to', 'in', 'is', 'it') GROUP BY ALL)
SELECT doc_id, word, term_count, count(*) OVER (PARTITION BY word) AS doc_count,
       term_count * ln((SELECT count(DISTINCT doc_id) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM terms
"""


def letter_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every lower-cased code point but the space."""
    return ops.letter_counts(corpus(spark, tables_dir))


LETTER_FREQUENCY_SQL = """
SELECT letter, count(*) AS count
FROM (SELECT unnest(string_split(lower(line), '')) AS letter FROM text_lines)
WHERE letter NOT IN ('', ' ') GROUP BY letter
"""


def longest_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line with the most space-separated words (ties: smallest doc_id, line_no)."""
    lines = corpus(spark, tables_dir).select(
        "doc_id", "line_no", "line", F.size(ops.space_tokens(F.col("line"))).alias("word_count")
    )
    best = best_row_per_group(
        lines.withColumn("_all", F.lit(0)),
        ["_all"],
        [-F.col("word_count"), F.col("doc_id"), F.col("line_no")],
    )
    return best.select("doc_id", "line_no", "line", "word_count")


LONGEST_LINE_SQL = f"""
SELECT doc_id, line_no, line, CAST(len({DUCK_SPACE_TOKENS}) AS INTEGER) AS word_count
FROM text_lines ORDER BY word_count DESC, doc_id, line_no LIMIT 1
"""


def token_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count of runs of characters other than space and tab."""
    return ops.token_total(corpus(spark, tables_dir))


TOKEN_TOTAL_SQL = """
SELECT coalesce(sum(len(regexp_extract_all(line, '[^ \\t]+'))), 0)::BIGINT AS tokens FROM text_lines
"""


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line text with its occurrences and number of documents.

    Counted per (line, doc) first, so a line repeated across many documents is
    spread over tasks before the per-line totals are combined.
    """
    per_doc = corpus(spark, tables_dir).groupBy("line", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("line").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("documents")
    )


DISTINCT_LINES_SQL = """
SELECT line, count(*) AS occurrences, count(DISTINCT doc_id) AS documents FROM text_lines GROUP BY line
"""


def line_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, total and largest length in code points, empty lines."""
    length = F.length("line")
    return (
        corpus(spark, tables_dir)
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(length).cast("bigint").alias("total_chars"),
            F.max(length).alias("max_chars"),
            F.sum((F.col("line") == "").cast("bigint")).alias("empty_lines"),
        )
    )


LINE_LENGTHS_SQL = """
SELECT doc_id, count(*) AS lines, sum(length(line))::BIGINT AS total_chars,
       CAST(max(length(line)) AS INTEGER) AS max_chars,
       sum(CASE WHEN line = '' THEN 1 ELSE 0 END)::BIGINT AS empty_lines
FROM text_lines GROUP BY doc_id
"""


def whitespace_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of spaces and tabs collapsed to one space, ends trimmed."""
    return corpus(spark, tables_dir).select(
        "doc_id", "line_no", collapse_whitespace(F.col("line")).alias("clean")
    )


WHITESPACE_CLEANUP_SQL = """
SELECT doc_id, line_no, trim(regexp_replace(line, '[ \\t]+', ' ', 'g'), ' ') AS clean FROM text_lines
"""


def case_initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper, lower and title case of each line, and its lower-cased first character."""
    line = F.col("line")
    return corpus(spark, tables_dir).select(
        "doc_id",
        "line_no",
        F.upper(line).alias("upper"),
        F.lower(line).alias("lower"),
        F.initcap(line).alias("title"),
        F.substring(F.lower(line), 1, 1).alias("initial"),
    )


CASE_INITIALS_SQL = """
SELECT doc_id, line_no, upper(replace(line, 'ß', 'SS')) AS upper, lower(line) AS lower,
       array_to_string(list_transform(string_split(line, ' '),
                                      lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS title,
       substring(lower(line), 1, 1) AS initial
FROM text_lines
"""

# Runs of two or more lower-case ASCII vowels.
VOWEL_RUN = "[aeiou]{2,}"


def regex_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the non-overlapping runs of two or more vowels per line."""
    line = F.col("line")
    return corpus(spark, tables_dir).select(
        "doc_id",
        "line_no",
        F.regexp_count(line, F.lit(VOWEL_RUN)).alias("match_count"),
        F.regexp_extract_all(line, F.lit(VOWEL_RUN), 0).alias("matches"),
    )


REGEX_MATCHES_SQL = """
SELECT doc_id, line_no, CAST(len(regexp_extract_all(line, '[aeiou]{2,}')) AS INTEGER) AS match_count,
       regexp_extract_all(line, '[aeiou]{2,}') AS matches
FROM text_lines
"""


def top_words(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent normalized words with their counts.

    Counts are exact, which is within any approximation bound; only the k best
    rows per task reach the final merge.
    """
    counts = ops.normalized_word_counts(corpus(spark, tables_dir)).where(F.col("word") != "")
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def write_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the corpus lines as a fresh text folder and read the folder back."""
    folder = scratch_path(spark, "text-lines")
    sinks.write_text(corpus(spark, tables_dir), folder, "line")
    return read_text_lines(spark, folder)


WRITE_LINES_SQL = "SELECT line AS value FROM text_lines"


def roundtrip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines as text, read them back and compare token totals on the cluster."""
    lines = corpus(spark, tables_dir)
    folder = scratch_path(spark, "text-audit")
    sinks.write_text(lines, folder, "line")
    per_line = F.regexp_count(F.col("text"), F.lit("[^ \t]+"))
    both = lines.select(F.col("line").alias("text"), F.lit(True).alias("is_source")).unionByName(
        read_text_lines(spark, folder).select(F.col("value").alias("text"), F.lit(False).alias("is_source"))
    )
    totals = both.agg(
        F.coalesce(F.sum(F.when(F.col("is_source"), per_line)), F.lit(0)).cast("bigint").alias("source_tokens"),
        F.coalesce(F.sum(F.when(~F.col("is_source"), per_line)), F.lit(0)).cast("bigint").alias("stored_tokens"),
    )
    return totals.withColumn("agree", F.col("source_tokens") == F.col("stored_tokens"))


ROUNDTRIP_AUDIT_SQL = """
SELECT t AS source_tokens, t AS stored_tokens, true AS agree
FROM (SELECT coalesce(sum(len(regexp_extract_all(line, '[^ \\t]+'))), 0)::BIGINT AS t FROM text_lines)
"""


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files back as one row per line."""
    return read_text_lines(spark, folder)
