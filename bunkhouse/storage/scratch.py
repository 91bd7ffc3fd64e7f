"""Intermediate results, written to the shared folder named by `spark.checkpoint.dir`.

A written table survives the loss of any executor. Unlike a checkpointed RDD it also has a true
size and can be read by column, so the joins that follow are planned well.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bunkhouse.storage.files import FileSystem

_block_folder: ContextVar[str | None] = ContextVar(
    "scratch folder of the enclosing block", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bunkhouse-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. It is not cleaned up automatically."""
    return f"{shared_folder(spark)}/bunkhouse-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and return a DataFrame that reads it back.

    The files are deleted when the enclosing `released` context exits, or otherwise when the application does.
    """
    spark = df.sparkSession
    path = f"{_block_folder.get() or _application_folder(spark)}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows, or only those matching `condition`, in the same pass."""
    count_expr = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    materialized_df, metrics = materialize_observed(df, count_expr.alias("rows"))
    return materialized_df, metrics["rows"]


def materialize_observed(
    df: DataFrame, *metrics: Column | str
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute named aggregate `metrics` (columns or SQL expressions) in the same pass."""
    observation = Observation()
    metric_cols = (
        F.expr(metric) if isinstance(metric, str) else metric for metric in metrics
    )
    return materialize(df.observe(observation, *metric_cols)), observation.get


@contextmanager
def released(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized within this context when it exits."""
    shared_dir = shared_folder(spark)
    with FileSystem(spark, shared_dir).work_folder(shared_dir) as scratch_dir:
        token = _block_folder.set(scratch_dir)
        try:
            yield
        finally:
            _block_folder.reset(token)


@cache
def _application_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    return FileSystem(spark, shared_dir).application_folder(shared_dir)
