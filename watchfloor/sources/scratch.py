"""Scratch storage for intermediate results that must survive executor loss.

Everything is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from watchfloor.session import is_local_mode
from watchfloor.sources.files import StoragePath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCOPED_TEMP_DIRS: ContextVar[list[StoragePath] | None] = ContextVar(
    "spooled", default=None
)
_SPOOL_DIRS: WeakKeyDictionary[DataFrame, StoragePath] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's shared scratch directory, which must be set except in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="watchfloor-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/watchfloor/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. Best for aggregates; use ``spool`` for large data."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def resolve_output_dir(spark: SparkSession, name: str, root: str | None) -> str:
    """Return an output path under ``root`` if given, otherwise in the scratch directory."""
    return new_folder(spark, name) if root is None else f"{root.rstrip('/')}/{name}"


def save(rows: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Fail if the table exists."""
    return _write(rows, resolve_output_dir(rows.sparkSession, name, root))


def spool(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table with a known size and prunable scans."""
    return _spool_to(_allocate_temp_dir(rows.sparkSession, "spool"), rows)


def _allocate_temp_dir(spark: SparkSession, purpose: str) -> StoragePath:
    """Return a new temporary path, registered for cleanup by any enclosing ``tidying_up``."""
    temp_dir = StoragePath(spark, new_folder(spark, purpose))
    if (temp_dirs := _SCOPED_TEMP_DIRS.get()) is not None:
        temp_dirs.append(temp_dir)
    return temp_dir


def _spool_to(folder: StoragePath, rows: DataFrame) -> DataFrame:
    spooled_df = _write(rows, folder.uri)
    _SPOOL_DIRS[spooled_df] = folder
    return spooled_df


def delete_spooled_table(spooled_df: DataFrame) -> None:
    """Delete the files of a table returned by ``spool``. It must not be read afterwards."""
    _SPOOL_DIRS.pop(spooled_df).delete()


def spooled(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to run inside ``one_job`` and spool its result."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        output_dir = _allocate_temp_dir(rows.sparkSession, "spool")
        with one_job(rows.sparkSession):
            return _spool_to(output_dir, job(rows, *args, **kwargs))

    return wrapper


@contextmanager
def one_job(spark: SparkSession) -> Iterator[None]:
    """Clean up a multi-step job's shuffle files and spooled tables, leaving only its output.

    Each step's shuffle files are deleted as soon as its table is written, so the job only needs
    disk space for its largest step rather than for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with tidying_up():
            yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def tidying_up() -> Iterator[None]:
    """On exit, delete only the tables that were spooled inside this block.

    A query result may depend on these tables, so collect, show or write it inside the block.
    """
    temp_dirs: list[StoragePath] = []
    token = _SCOPED_TEMP_DIRS.set(temp_dirs)
    try:
        yield
    finally:
        _SCOPED_TEMP_DIRS.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.delete()


def _write(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def measure(
    rows: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame with ``keep`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return keep(rows.observe(observation, *metric_exprs)), observation.get
