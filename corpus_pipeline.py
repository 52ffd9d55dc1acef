"""From raw documents to training sequences: drop toxic texts and near-copies, cut repeated strings, pack.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; the next one reads it from storage.
All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import packed, quoted, restored, written
from kestrel.llm.jaccard_join import near_copies
from kestrel.llm.packing import pack_documents
from kestrel.llm.queries import toxicity_model
from kestrel.llm.suffix_dedup import drop_repeated_strings
from kestrel.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones in base_dir, doesn't reject.

    Null texts and texts without words stay.
    """
    numbered = docs.toDF(*[f"column{k}" for k in range(len(docs.columns))])  # no column can share a name with the scores
    scored = score_toxicity(numbered, toxicity_model(spark, base_dir), f"column{docs.columns.index('text')}")
    return scored.where("predicted = 0").select(numbered.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-copies: that with the smallest id. Repeated rows go too.

    Null and empty texts have no copies. A null id is the smallest of all.
    """
    groups = near_copies(docs).where("doc_id <=> component_id").select("doc_id")
    # both sides are dealt out by the same key, which then serves to find repeated rows too
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = docs.select(F.struct(*[quoted(name) for name in docs.columns if name != "text"]).alias("row"), key.alias("key"), "text")
    once = packed(rows).join(groups.select(key.alias("key")), "key", "left_semi").dropDuplicates(["key", "text"])
    return restored(once).select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without the strings of 100 bytes that stand in an earlier text; all documents stay, some empty.

    Where a cut falls inside a character, the rest of that character goes too.
    """
    cut = drop_repeated_strings(docs, as_text=True)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sequences of up to 2048 token ids, piece by piece; a null or empty text is its end id alone."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in base_dir."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name)
    return docs
