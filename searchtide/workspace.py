"""Materialize intermediate results in the cluster's shared storage.

Reused DataFrames are written under ``spark.checkpoint.dir``. Unlike cached blocks, these files survive
executor loss, and Spark plans downstream joins using their actual size.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from searchtide.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[Folder] | None] = ContextVar(
    "temporary_folders", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="searchtide-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/searchtide/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back, truncating the lineage."""
    return _write_step(rows, _temporary_folders.get())


def delete_materialized(step: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``materialize``. It must no longer be in use."""
    _materialized_folders.pop(step).remove()


def replace_materialized(step: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, then delete the previously materialized ``step`` that they replace."""
    materialized_df = materialize(rows)
    delete_materialized(step)
    return materialized_df


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that ``materialize`` wrote within the context.

    Yields a function that materializes a DataFrame in the enclosing scope, so it outlives this context.
    """
    outer_scope_folders = _temporary_folders.get()
    folders: list[Folder] = []
    token = _temporary_folders.set(folders)
    try:
        yield lambda rows: _write_step(rows, outer_scope_folders)
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


def _write_step(rows: DataFrame, temporary: list[Folder] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = Folder(spark, new_work_folder(spark, "step"))
    if temporary is not None:
        temporary.append(folder)
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df
