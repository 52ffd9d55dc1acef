"""A streaming source that replays a stored table in order of one of its columns.

Offsets are values of the order column (``seq`` for the line feed): an offset
``pos`` means every row with ``order <= pos`` has been served. Each
micro-batch covers the next range of the order column, at most ``span``
wide, split into ``numPartitions`` sub-ranges read in parallel by executors.
Rows are read with PyArrow, filtered on the order column, so each task opens
only the files whose range overlaps its own, and reads only such row groups.

The driver only ever reads Parquet footers, once and several at a time, for
the column's minimum and maximum in every file. The last committed offset is written to ``progressPath`` so that
a restarted query, which Spark resumes from its checkpointed offsets,
continues where it stopped; ranges are replayed exactly, so a retried batch
reads the same rows.

For a bounded replay an end-of-input record can be appended after the last
row (option ``endMarker``), so that event-time operators downstream can
advance their watermark to the end of the input and flush.

Register once per session with :func:`register_replay_source`; then::

    spark.readStream.format("table_replay").option("path", ...).load()
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "table_replay"

#: Rows that a task hands to Spark at once.
BATCH_ROWS = 50_000

_ARROW_TO_SPARK = {
    "int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint",
    "float": "float", "double": "double", "bool": "boolean", "string": "string",
    "large_string": "string", "binary": "binary", "large_binary": "binary", "date32[day]": "date",
}


def _spark_type(arrow_type) -> str:
    text = str(arrow_type)
    if text.startswith("timestamp"):
        return "timestamp" if "tz=" in text else "timestamp_ntz"
    if text in _ARROW_TO_SPARK:
        return _ARROW_TO_SPARK[text]
    raise TypeError(f"unsupported column type {text}")


def _dataset(path: str, files: list[str] | None = None):
    """The stored table, or some ``files`` of it, named as its file system names them."""
    import pyarrow.dataset as ds
    from pyarrow import fs

    if not files:
        return ds.dataset(path, format="parquet")
    filesystem = fs.FileSystem.from_uri(path)[0] if "://" in path else fs.LocalFileSystem()
    return ds.dataset(files, format="parquet", filesystem=filesystem)


def _as_int(value) -> int:
    """Order values as integers: timestamps become epoch microseconds."""
    if hasattr(value, "timestamp") and not isinstance(value, (int, float)):
        import datetime as _dt

        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        delta = value - epoch
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return int(value)


def _file_ranges(path: str, column: str) -> list[tuple[str, int | None, int | None]]:
    """(file, minimum, maximum) of the order column for every file with rows, from Parquet footers; None where unknown."""
    from concurrent.futures import ThreadPoolExecutor

    def of_file(fragment) -> tuple[str, int | None, int | None] | None:
        md = fragment.metadata
        idx = md.schema.to_arrow_schema().get_field_index(column)
        groups = [md.row_group(g).column(idx).statistics for g in range(md.num_row_groups) if md.row_group(g).num_rows]
        if any(stats is None or not stats.has_min_max for stats in groups):
            return fragment.path, None, None
        return (fragment.path, min(_as_int(s.min) for s in groups), max(_as_int(s.max) for s in groups)) if groups else None

    with ThreadPoolExecutor(16) as pool:
        return [found for found in pool.map(of_file, _dataset(path).get_fragments()) if found]


class _Progress:
    """The last committed offset, kept in a small JSON file (any PyArrow file system)."""

    def __init__(self, uri: str | None):
        self.uri = uri

    def load(self) -> int | None:
        if not self.uri:
            return None
        from pyarrow import fs

        filesystem, path = fs.FileSystem.from_uri(self.uri)
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with filesystem.open_input_stream(path) as f:
            return json.loads(f.read().decode())["pos"]

    def save(self, pos: int) -> None:
        if not self.uri:
            return
        from pyarrow import fs

        filesystem, path = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(path) as f:
            f.write(json.dumps({"pos": pos}).encode())


class _RangePartition(InputPartition):
    def __init__(self, lo: int, hi: int, files: list[str]):
        super().__init__((lo, hi))
        self.lo, self.hi, self.files = lo, hi, files


class TableReplayReader(DataSourceStreamReader):
    def __init__(self, options: dict, columns: list[str]):
        self.path = options["path"]
        self.order = options.get("orderColumn", "seq")
        self.columns = columns
        self.parts = int(options.get("numPartitions", "4"))
        lo, hi = options.get("minOrder"), options.get("maxOrder")
        self.files = _file_ranges(self.path, self.order)
        if (lo is None or hi is None) and any(first is None for _, first, _ in self.files):
            raise ValueError(f"{self.order} lacks statistics; pass minOrder and maxOrder")
        lo = min((first for _, first, _ in self.files), default=None) if lo is None else lo
        hi = max((last for _, _, last in self.files), default=None) if hi is None else hi
        self.lo = int(lo) if lo is not None else 0
        self.hi = int(hi) if hi is not None else -1
        batches = int(options.get("batches", "1"))
        default_span = max(1, math.ceil((self.hi - self.lo + 1) / max(1, batches)))
        self.span = int(options.get("span", default_span))
        # An optional end-of-input record (JSON of column values) served once,
        # after every stored row, with order value ``hi + 1``.
        self.end_marker = json.loads(options["endMarker"]) if options.get("endMarker") else None
        if self.end_marker is not None:
            self.hi += 1
        self.progress = _Progress(options.get("progressPath"))
        committed = self.progress.load()
        self.seen = committed if committed is not None else self.lo - 1
        self.stopped = False

    def initialOffset(self) -> dict:
        return {"pos": self.lo - 1}

    def latestOffset(self) -> dict:
        if self.stopped:
            return {"pos": self.seen}
        nxt = min(self.hi, self.seen + self.span)
        nxt = max(nxt, self.seen)
        self.seen = nxt
        return {"pos": nxt}

    def partitions(self, start: dict, end: dict):
        lo, hi = int(start["pos"]), int(end["pos"])
        self.seen = max(self.seen, hi)
        if hi <= lo:
            return []
        width = max(1, math.ceil((hi - lo) / self.parts))
        near = self._overlapping(self.files, lo, hi)
        return [_RangePartition(a, min(hi, a + width), [name for name, _, _ in self._overlapping(near, a, min(hi, a + width))])
                for a in range(lo, hi, width)]

    @staticmethod
    def _overlapping(files: list, lo: int, hi: int) -> list:
        return [file for file in files if file[1] is None or (file[1] <= hi and file[2] > lo)]

    def __getstate__(self) -> dict:
        """What goes to the tasks: their partitions name their files, so the list of all stays here."""
        return {**self.__dict__, "files": []}

    def read(self, partition: _RangePartition) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        data = _dataset(self.path, partition.files)
        col = pc.field(self.order)
        otype = data.schema.field(self.order).type
        if pa.types.is_timestamp(otype):
            lo = pa.scalar(partition.lo, type=pa.timestamp("us", tz=otype.tz)).cast(otype)
            hi = pa.scalar(partition.hi, type=pa.timestamp("us", tz=otype.tz)).cast(otype)
        else:
            lo, hi = partition.lo, partition.hi
        if partition.files:
            yield from data.to_table(columns=self.columns, filter=(col > lo) & (col <= hi)).sort_by(self.order).to_batches(max_chunksize=BATCH_ROWS)
        if self.end_marker is not None and partition.lo < self.hi <= partition.hi:
            row = {c: self.end_marker.get(c) for c in self.columns}
            row[self.order] = self.hi
            schema = pa.schema([data.schema.field(name) for name in self.columns])
            yield pa.Table.from_pylist([row], schema=schema).to_batches()[0]

    def commit(self, end: dict) -> None:
        self.progress.save(int(end["pos"]))

    def stop(self) -> None:
        """Cancel: serve no further ranges."""
        self.stopped = True


class TableReplaySource(DataSource):
    """``table_replay``: replay a stored table by ranges of an order column."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        arrow_schema = _dataset(self.options["path"]).schema
        wanted = self.options.get("columns")
        names = wanted.split(",") if wanted else arrow_schema.names
        return ", ".join(f"`{n}` {_spark_type(arrow_schema.field(n).type)}" for n in names)

    def streamReader(self, schema) -> TableReplayReader:
        return TableReplayReader(self.options, [f.name for f in schema.fields])


def register_replay_source(spark: SparkSession) -> None:
    """Register the ``table_replay`` format with the session (idempotent).

    The source is planned in a Python process on the driver that does not see
    files added with ``addPyFile``, so this module is pickled by value: the
    reader travels with its code and needs nothing installed.
    """
    import sys

    from pyspark import cloudpickle

    from kestrel.session import ship_package

    ship_package(spark)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TableReplaySource)
