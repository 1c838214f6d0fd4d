"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing lives only on an executor, so losing one costs no more than its running tasks.
"""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from hashmark.sources.storage import OwnedDirectories

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's shared checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or not is_under_dir(current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="hashmark-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def is_under_dir(qualified_path: str, directory: str) -> bool:
    """Check whether a fully qualified Spark path is under ``directory``, which may be relative or lack a scheme."""
    return (
        posixpath.normpath(urlparse(directory).path).strip("./") + "/"
        in qualified_path + "/"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Use for results read by multiple branches or iterations."""
    get_shared_dir(rows.sparkSession)
    return _reset_inflated_size_estimate(rows.checkpoint())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` that writes temporary Parquet tables, deleted on exit.

    This suits numerous or wide intermediate results: reads can prune columns, Spark has accurate size statistics,
    and storage is freed immediately. Results needed after the context exits must be persisted separately.
    """
    temp_dir = new_scratch_path(spark, "temporary")
    owned_dirs = OwnedDirectories(spark)
    owned_dirs.create(temp_dir)

    def materialize_to_parquet(rows: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize_to_parquet
    finally:
        owned_dirs.remove(temp_dir)


def _reset_inflated_size_estimate(df: DataFrame) -> DataFrame:
    """Reset a size estimate that exceeds Spark's default for an unknown size.

    A checkpoint inherits its plan's estimate, and Spark estimates a join's size as the product of its input sizes.
    In iterative jobs the estimate grows to millions of digits, and planning takes longer than execution.
    """
    spark = df.sparkSession
    query_execution = df._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() < 2**63:
        return df
    jdf = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)
