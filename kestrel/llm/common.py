"""What the corpus operators share: Arrow stages, document keys, packed texts and work tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.session import ship_package, written

#: Text bytes that one task of a text-heavy stage should get.
TASK_BYTES = 32 << 20


def in_arrow(df: DataFrame, stage: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             schema: str | StructType) -> DataFrame:
    """`mapInArrow`, after making this package importable in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(stage, schema)


def fields(df: DataFrame, without: str, added: str) -> StructType:
    """The columns of `df` but for one, and then the added ones, whatever names they have."""
    return StructType([field for field in df.schema if field.name != without] + StructType.fromDDL(added).fields)


def task_count(df: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Shuffle partitions for the rows of `df`: the session's number, more where tasks would exceed `task_bytes`.

    Spark knows the size of stored tables only; for other rows the session's number stands.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, size // task_bytes) if size < 1 << 56 else least


def documents_by_key(docs: DataFrame, id_col: str, text_col: str, with_row: bool = False) -> DataFrame:
    """(id, sub, text): `sub` tells apart different texts under one id; identical rows are one document.

    A null id is ordered before all others; a null text is empty. With `with_row`, the other columns
    follow as one struct, `row`.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.xxhash64(text).bitwiseAND(0x7FFFFFFF).cast("int").alias("sub"), text.alias("text"),
                       *([F.struct(*[quoted(name) for name in docs.columns if name != text_col]).alias("row")] if with_row else []))


def packed(docs: DataFrame) -> DataFrame:
    """The same rows with compressed texts, which makes shuffling them about a third as large."""
    rest = [name for name in docs.columns if name != "text"]
    return in_arrow(docs.select(*map(quoted, rest), "text"), _pack, fields(docs, "text", "text binary"))


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def restored(docs: DataFrame) -> DataFrame:
    """Undo `packed`; the text comes last."""
    rest = [name for name in docs.columns if name != "text"]
    return in_arrow(docs.select(*map(quoted, rest), "text"), _restore, fields(docs, "text", "text string"))


def squeezed(data: bytes) -> bytes:
    return zstandard.compress(data, 3)


def _pack(batches):
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = pa.array([squeeze(text.as_buffer()) if text.is_valid else None for text in batch.column("text").cast(pa.large_binary())], pa.binary())
        yield pa.RecordBatch.from_arrays([texts if name == "text" else batch.column(name) for name in batch.schema.names],
                                         batch.schema.names)


def _restore(batches):
    for batch in batches:
        texts = pa.array(unpacked(batch.column("text")), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)


def unpacked(column: pa.Array) -> list[bytes | None]:
    expand = zstandard.ZstdDecompressor().decompress
    return [expand(text.as_buffer()) if text.is_valid else None for text in column]


def whole_partition(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a task's partition together; None without rows."""
    batches = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(batches).combine_chunks() if batches else None


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def record_batches(columns: dict[str, np.ndarray | pa.Array], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Columns of equal length, in batches of bounded size."""
    for batch in pa.table(columns).to_batches(max_chunksize=rows):
        yield batch
