"""Tokenizing text lines and counting words.

Lines are split on U+0020 only with JVM split rules (see
:func:`kestrel.functions.text.space_tokens`); comparison is exact, so case,
accents and Unicode normalization form all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import code_points, space_tokens
from kestrel.operators.rolling import running_count


def tokenize(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """One row per token: ``id_col``, pos (1-based) and token."""
    exploded = lines.select(id_col, F.posexplode(space_tokens(F.col(line_col))).alias("pos0", "token"))
    return exploded.select(id_col, (F.col("pos0") + 1).cast("int").alias("pos"), "token")


def word_count(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Final count per distinct token (partial counts are combined before the shuffle)."""
    return tokens.groupBy(F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(tokens: DataFrame, id_col: str = "line_id", buckets: int | None = None) -> DataFrame:
    """One row per token with the word's count so far in (line, position) order."""
    words = tokens.withColumnRenamed("token", "word")
    return running_count(words, ["word"], [id_col, "pos"], "count", buckets=buckets)


def distinct_upper_characters(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct code points of all upper-cased tokens (full Unicode case mapping)."""
    chars = lines.select(F.explode(code_points(F.upper(F.col(line_col)))).alias("ch"))
    return chars.where(F.col("ch") != " ").distinct()
