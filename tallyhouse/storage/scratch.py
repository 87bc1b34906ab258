"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import files

Materializer = Callable[[DataFrame, str], DataFrame]


def unique_name(prefix: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path that is shared by all executors and survives executor loss."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{unique_name(prefix)}"


class TemporaryFolder:
    """A scratch directory for intermediate files, deleted on exit from a ``with`` block."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = scratch_folder(spark, prefix)
        self._file_system, self._folder = files.resolve(spark, self.path)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` here and read them back. The files are deleted on application exit."""
        materialized_df = materialize_in(rows, self.path)
        self._file_system.deleteOnExit(self._folder)
        return materialized_df

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Use this for an expensive result shared by several branches of a plan. Unlike a cache, the
    table survives executor loss, and its size is known when Spark picks a join strategy. It is
    deleted on application exit.
    """
    return TemporaryFolder(rows.sparkSession, prefix).store(rows)


def materialize_in(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`materialize`, but write to ``path``, which must not exist yet."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` that writes zstd-compressed temporary tables.

    The tables are deleted when the block exits, so all actions that read them must finish first.
    """
    with ExitStack() as stack:

        def materialize_compressed(rows: DataFrame, prefix: str) -> DataFrame:
            path = stack.enter_context(TemporaryFolder(rows.sparkSession, prefix))
            rows.write.parquet(path, compression="zstd")
            return rows.sparkSession.read.schema(rows.schema).parquet(path)

        yield materialize_compressed


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root().name


@functools.cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)
