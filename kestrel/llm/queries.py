"""The corpus operators applied to stored tables: job(spark, base_dir) -> DataFrame.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_bpe import encode_documents
from kestrel.llm.chat_format import format_conversations, masked_texts, parsed_turns
from kestrel.llm.common import written
from kestrel.llm.jaccard_join import near_copies
from kestrel.llm.metric_search import largest_products
from kestrel.llm.packing import pack_documents
from kestrel.llm.phrase_dedup import drop_repeated_phrases
from kestrel.llm.resampling import resample
from kestrel.llm.ring_sharding import shard_rows
from kestrel.llm.suffix_dedup import drop_repeated_strings
from kestrel.llm.token_files import read_token_files, write_token_files
from kestrel.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from kestrel.llm.vector_dedup import link_near_vectors
from kestrel.session import work_dir

#: True for the quarter of documents on which the toxicity model is measured, not trained.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"

#: Labelled documents of each kind, toxic and other, that the toxicity model learns from at most.
TRAINED_ON = 2000


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_model(spark: SparkSession, base_dir: str) -> ToxicityModel:
    """Trained on labelled documents outside the held-out quarter, picked before any text is read."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic").where(f"not {HELD_OUT}")
    picked = [labels.where(f"toxic = {kind}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINED_ON) for kind in (0, 1)]
    texts = _documents(spark, base_dir).select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    return train_toxicity(written(texts, "labelled"), most=TRAINED_ON)


def repeated_phrase_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words removed as recurring 35-word phrases, and a digest of what is left."""
    return drop_repeated_phrases(_documents(spark, base_dir)).drop("kept")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: a toxicity score, the decision, and whether it belongs to the held-out quarter."""
    docs = _documents(spark, base_dir).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "text")
    return score_toxicity(docs, toxicity_model(spark, base_dir)).drop("text")


def largest_vector_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return largest_products(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "vec_id % 50 = 0")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its number of 5-word shingles and the group of near-copies it belongs to."""
    return near_copies(_documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of up to 2048 tokens."""
    return pack_documents(_documents(spark, base_dir), _tokenizer("byte_bpe_50k.json"), end_id=1).drop("ids")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of eight, whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, base_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                              F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, shards=8).withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def repeated_string_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as later copies of 100-byte strings, and a digest of what is left."""
    return drop_repeated_strings(_documents(spark, base_dir)).drop("kept", "row")


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files in the work folder and list what the files hold."""
    files = write_token_files(_documents(spark, base_dir), work_dir(spark, "tokens"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_files(files)


def near_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vector: its links of cosine 0.93 or more within its label, its group, and whether it stays."""
    return link_near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def byte_bpe_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: token count, a digest of its byte-level BPE ids, and one of the text decoded from them."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    return encode_documents(docs, _tokenizer("byte_bpe_multi_50k.tiktoken")).drop("text", "ids")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, the text under the loss mask, and digests of both."""
    formatted = format_conversations(conversations)
    turns = formatted.withColumn("turns", parsed_turns(F.col("formatted")))
    learnt = F.array_join(masked_texts(F.col("formatted"), F.col("loss")), "")
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        learnt.alias("learnt"), "formatted").select(
        "conv_id", "n_turns", "turns_sha256", F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its importance weight for the benchmark's texts, and its rank if it is drawn."""
    target = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return resample(_documents(spark, base_dir).select("doc_id", "text"), target).drop("row")
