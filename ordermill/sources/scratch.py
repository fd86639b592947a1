"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.filesystem import HadoopPath
from ordermill.validation import require

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    require(
        sc.master.startswith("local"),
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share",
    )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the Spark application exits."""
    return HadoopPath(spark, get_shared_folder(spark)).new_temporary_folder(
        f"ordermill-{purpose}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data that `materialise` writes within this context when it exits, rather than on application exit."""
    with HadoopPath(spark, get_shared_folder(spark)).passing_folder(
        "ordermill-scope"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialise(table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute a table once, write it to Parquet and read it back.

    Downstream steps then share one pass over the input and read only the columns they use. Spark also gets accurate
    size statistics, so it broadcasts the table when it is small and shuffles it otherwise.
    """
    spark = table.sparkSession
    path = f"{_scope.get() or create_work_folder(spark, 'step')}/{uuid.uuid4().hex}"
    table.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(table.schema).parquet(path)
