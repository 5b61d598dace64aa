"""Token and character statistics over a column of text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.strings import code_points, split_keep_inner, trim_control


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on single spaces (inner and leading empties kept)."""
    return split_keep_inner(line, " ")


def normalized_word(token: Column) -> Column:
    """A token trimmed of characters at or below U+0020 and lower-cased."""
    return F.lower(trim_control(token))


def count_values(df: DataFrame, column: str, out: str = "count") -> DataFrame:
    """Occurrences of each value; partial counts are combined before the shuffle."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(out))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Exact, case-sensitive counts of space-separated tokens."""
    words = lines.select(F.explode(space_tokens(F.col(line_col))).alias("word"))
    return count_values(words, "word")


def normalized_word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Counts of space-separated tokens after trimming and lower-casing."""
    words = lines.select(F.explode(space_tokens(F.col(line_col))).alias("token"))
    return count_values(words.select(normalized_word(F.col("token")).alias("word")), "word")


def kept_words(
    lines: DataFrame, separators: str, stop_words: Sequence[str], line_col: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per ``word`` split at any separator character, without empties and stop words; ``keep`` names
    columns to carry along."""
    pattern = "[" + "".join("\\" + c if not c.isalnum() else c for c in separators) + "]"
    pieces = lines.select(*keep, F.explode(F.split(F.col(line_col), pattern, -1)).alias("piece"))
    words = pieces.select(*keep, normalized_word(F.col("piece")).alias("word"))
    return words.where((F.col("word") != "") & ~F.col("word").isin(list(stop_words)))


def stopword_counts(
    lines: DataFrame,
    separators: str,
    stop_words: Sequence[str],
    line_col: str = "line",
) -> DataFrame:
    """Counts of words split at any separator character, without empties and stop words."""
    return count_values(kept_words(lines, separators, stop_words, line_col), "word")


def term_weights(words: DataFrame, document: str, documents: DataFrame, frequent_share: float = 0.001) -> DataFrame:
    """``(document, word, term_count, doc_count, weight)`` for each word of each document.

    ``words`` has one row per occurrence; ``documents`` has one row per document, those without words included. The weight is the
    count in the document times the logarithm of (documents / documents with the word).

    A word that is in over ``frequent_share`` of the documents would put as many rows into one task of
    a join. There are at most (distinct words of a mean document / ``frequent_share``) such words, so their
    document counts are sent to all tasks; only rarer words are joined by a shuffle.
    """
    terms = words.groupBy(document, "word").agg(F.count(F.lit(1)).alias("term_count"))
    held_by = terms.groupBy("word").agg(F.count(F.lit(1)).alias("doc_count"))
    total = documents.count()
    frequent = held_by.where(F.col("doc_count") > total * frequent_share)
    rare = held_by.where(F.col("doc_count") <= total * frequent_share)
    of_frequent = terms.join(F.broadcast(frequent), "word")
    of_rare = terms.join(F.broadcast(frequent.select("word")), "word", "left_anti").join(rare, "word")
    weight = F.col("term_count") * F.log(F.lit(float(total)) / F.col("doc_count"))
    return of_frequent.unionByName(of_rare).select(document, "word", "term_count", "doc_count", weight.alias("weight"))


def letter_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Counts of every lower-cased code point except the space; an empty line has none."""
    letters = lines.select(F.explode(code_points(F.lower(F.col(line_col)))).alias("letter"))
    return count_values(letters.where(~F.col("letter").isin("", " ")), "letter")


def token_total(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Number of maximal runs of characters other than space and tab, in one row.

    Each line contributes a count; no token ever leaves its task.
    """
    per_line = F.regexp_count(F.col(line_col), F.lit("[^ \t]+"))
    return lines.agg(F.coalesce(F.sum(per_line), F.lit(0)).cast("bigint").alias("tokens"))
