"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8_texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each slice take about ``most_bytes``, one text at
    least. Spark fills batches by rows, so a run of long texts could fill a worker's memory."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        groups = (np.cumsum(sizes) - sizes) // most_bytes
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


_held: dict[object, object] = {}


def held(key: object, make: Callable[[], object]) -> object:
    """What an operator keeps for its next task in the same worker process, such as a tokenizer with
    the words it has seen. A worker keeps one such thing at a time."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def release_held() -> None:
    """Make room for an operator that keeps nothing between tasks."""
    if _held:
        _held.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a DDL string; only the driver can read DDL."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(df: DataFrame, schema: str,
                each: Callable[[pa.RecordBatch], dict[str, list]], holds: bool = False,
                most_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``each`` to slices of the rows of ``df`` as Arrow batches with a ``text`` column; it
    returns the output columns by name. ``holds`` says that it uses :func:`held`."""
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not holds:
            release_held()
        for batch in slices(batches, most_bytes=most_bytes):
            columns = each(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector holds finite numbers only and has the most common length of those (of two
    lengths equally common, the shorter)."""
    finite = vectors.filter(F.forall(column, lambda x: F.abs(x.cast("double")) < float("inf")) & (F.size(column) > 0))
    most = finite.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return finite.filter(F.size(column) == (most["n"] if most else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists of numbers as a matrix with one row for each list."""
    flat = np.asarray(pc.list_flatten(column))
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)
