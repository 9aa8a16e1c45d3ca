"""Pack nearby rows that share a key into a single row, so the key is only shuffled once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from searchtide.session import register_pickle_by_value

register_pickle_by_value(__name__)


def pack_rows_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group rows by key within each Arrow batch, collecting each non-key column into an array.

    Unlike ``groupBy``, this holds only one batch in memory, so a key may appear in multiple packed rows.
    """
    fields = [
        (
            field
            if field.name in keys
            else StructField(field.name, ArrayType(field.dataType))
        )
        for field in df.schema
    ]
    return df.mapInArrow(partial(_pack_batches, keys=keys), StructType(fields))


def unpack_rows(packed_rows: DataFrame, *keys: str) -> DataFrame:
    """Explode rows packed by ``keys`` back into individual rows, without a shuffle."""
    return packed_rows.select(
        *keys, F.inline(F.arrays_zip(*packed_rows.drop(*keys).columns))
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_codes = np.stack(
            [
                batch[key].dictionary_encode(null_encoding="encode").indices
                for key in keys
            ]
        )
        sort_indices = np.lexsort(key_codes[::-1])
        group_starts = np.flatnonzero(
            np.diff(key_codes[:, sort_indices], prepend=-1).any(axis=0)
        )
        offsets = pa.array(np.append(group_starts, len(sort_indices)), pa.int32())
        columns = [
            (
                column.take(sort_indices[group_starts])
                if name in keys
                else pa.ListArray.from_arrays(offsets, column.take(sort_indices))
            )
            for name, column in zip(batch.schema.names, batch.columns)
        ]
        yield pa.record_batch(columns, batch.schema.names)
