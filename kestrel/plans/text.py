"""Word jobs over the text files: tokens, batch and running word counts, distinct characters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import words
from kestrel.sinks.files import stored_outputs
from kestrel.sources.tables import read_table


def word_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the text files (line_id, line)."""
    return read_table(spark, base_dir, "word_lines", ["line_id", "line"])


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of every line: line_id, pos, token."""
    return words.tokenize(word_lines(spark, base_dir))


def batch_word_count(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Store the case-sensitive count of every token over all lines, and return it."""
    return stored_outputs(words.word_count(words.tokenize(word_lines(spark, base_dir))), "word-count", folder)


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running word count as a stream would emit it: one updated total per token."""
    return words.running_word_count(words.tokenize(word_lines(spark, base_dir))).select(
        "line_id", "pos", "word", "count")


def distinct_upper_characters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct characters of all upper-cased tokens."""
    return words.distinct_upper_characters(word_lines(spark, base_dir))


def file_top_words(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent words of every file; among equals the smaller by code points comes first.

    Words lie between spaces. Each task passes on only its own best of a file, so a large file isn't in one task.
    """
    lines = read_table(spark, base_dir, "word_lines", ["file_name", "line"])
    counts = lines.select("file_name", F.explode(F.split("line", " ")).alias("word")).where("word <> ''").groupBy("file_name", "word").count()
    best_first = Window.partitionBy("file_name").orderBy(F.desc("count"), "word")
    return counts.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select("file_name", "rank", "word", "count")


FILE_TOP_WORDS_SQL = """
WITH words AS (SELECT file_name, unnest(string_split(line, ' ')) AS word FROM word_lines),
counts AS (SELECT file_name, word, count(*) AS count FROM words WHERE word <> '' GROUP BY ALL)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word) AS rank, word, count
FROM counts QUALIFY rank <= 10
"""

# Reference SQL (DuckDB) for the jobs above. Tokens follow JVM split rules:
# an empty line is one empty token, trailing spaces produce no tokens.
_TOKENS = """
WITH _lines AS (
    SELECT line_id, line, rtrim(line, ' ') AS body FROM word_lines
), tokens AS (
    SELECT line_id, 1 AS pos, '' AS token FROM _lines WHERE line = ''
    UNION ALL
    SELECT line_id, CAST(generate_subscripts(string_split(body, ' '), 1) AS INTEGER) AS pos,
           unnest(string_split(body, ' ')) AS token
    FROM _lines WHERE body <> ''
)
"""

TOKENIZE_LINES_SQL = _TOKENS + "SELECT line_id, pos, token FROM tokens"

BATCH_WORD_COUNT_SQL = _TOKENS + "SELECT token AS word, count(*) AS count FROM tokens GROUP BY token"

RUNNING_WORD_COUNT_SQL = _TOKENS + """
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS count
FROM tokens
"""
