"""Apply Python functions to a column or to sorted rows, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

# A chunk is flushed once it reaches this many bytes or rows. Individual texts are never split.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 512

# Each task holds several off-heap copies of an Arrow batch, and Spark's default batch size is 64 MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

MetricsFunction = Callable[[list[bytes]], Sequence]


def utf8(text_col: str) -> Column:
    return F.col(text_col).cast("string").cast("binary")


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield chunks of texts in input order, replacing nulls with empty bytes."""
    return _iter_chunks((text.as_py() or b"" for text in texts), len)


def _iter_chunks(items: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= CHUNK_BYTES or len(chunk) == CHUNK_ROWS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def broadcast_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that broadcasts ``function``, and any model it captures, once per executor.

    Also lowers the session's Arrow batch size to a few megabytes, unless it is already configured.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    broadcast_fn = spark.sparkContext.broadcast(cloudpickle.dumps(function))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(cloudpickle.loads(broadcast_fn.value), batches)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def add_text_metrics(
    docs: DataFrame, text_col: str, metrics_fn: MetricsFunction, schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl``, which ``metrics_fn`` returns in schema order for each text chunk.

    Replaces existing columns with the same names. Sends only the text column to Python, with no shuffle.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def process_chunk(texts: list[bytes]) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(metrics_fn(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(process_chunk, iter_text_chunks(texts)), pa.struct(fields)
        ).combine_chunks()

    metrics_col = unique_column_name(docs, "measured")
    docs = docs.withColumn(
        metrics_col,
        broadcast_udf(docs.sparkSession, process_batch, schema)(utf8(text_col)),
    )
    return docs.withColumns(
        {name: F.col(metrics_col)[name] for name in schema.names}
    ).drop(metrics_col)


def filter_by_text(
    docs: DataFrame, text_col: str, predicate: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with all columns unchanged."""
    flag = unique_column_name(docs, "accepted")
    return (
        add_text_metrics(
            docs, text_col, lambda texts: [predicate(texts)], f"{flag} boolean"
        )
        .where(flag)
        .drop(flag)
    )


def map_rows(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows, in order, through a function that yields rows matching ``schema_ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for offset in range(0, len(batch), CHUNK_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(offset, CHUNK_ROWS).columns
                    )
                )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(function(iter_rows(batches)), _text_length):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return df.mapInArrow(apply, schema_ddl)


def _text_length(row: tuple) -> int:
    return sum(len(value) for value in row if isinstance(value, str))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), width)
