"""Shared scratch storage that lets intermediate results survive executor loss."""

import logging
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from erario.sources.files import TemporaryFolder

log = logging.getLogger(__name__)

Key = TypeVar("Key")
Result = TypeVar("Result")

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``; only a local session can do without."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_folder = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_folder and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            shared_folder
            or TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri()).path
        )
    folder = sc.getCheckpointDir()
    if folder.startswith("file:") and not sc.master.startswith("local"):
        _warn_once(
            f"{folder} is a local path: unless all machines mount it, intermediate results will be lost"
        )
    return folder


@cache
def _warn_once(message: str) -> None:
    log.warning(message)


def create_scratch_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create an empty folder in shared scratch storage and return its path.

    The folder is deleted when the enclosing :func:`short_lived_scratch` block exits. Outside such a
    block, or if ``lasting`` is true, it is kept until the application ends.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_folder(spark))
    if not lasting:
        _scoped_temp_folders.get([]).append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate in long sessions."""
    folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for reuse, preserving partitioning and ordering."""
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table, in a new folder by default, and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, so Spark
    can broadcast a small one without first shuffling the other side of a join. Iterative algorithms
    also need this, because a checkpoint inherits a size estimate that is multiplied by every join.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    # Dictionary encoding would slow the write and make Spark underestimate the in-memory size.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark)
    with short_lived_scratch():
        return spool(build_df(), folder)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent jobs concurrently, so small jobs can use the task slots that large ones leave idle."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
