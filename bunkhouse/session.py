"""Recommended Spark session settings and helpers for parallel execution."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")

# Results never depend on these settings.
SETTINGS = {
    # Split skewed join partitions at runtime. These two are also Spark's defaults.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 shuffle partitions Spark would otherwise report average block sizes, which hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A megabyte of these records is tens of thousands of rows, which is enough for several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Pack small files into partitions by size. Packing by file count would give one task all the largest files.
    "spark.sql.files.openCostInBytes": "8k",
    # Streaming state has one row per room, which is more than the default state store can hold in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A load generates more classes than the default codegen cache holds, and a stream needs them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Artifact isolation slows down class compilation, and DataFrame debugging slows down column construction.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("bunkhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_missing_skew_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings that the session is missing for skew join optimization."""
    get_conf = spark.conf.get
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    missing_keys = [key for key in required_flags if get_conf(key).lower() != "true"]
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    uses_avg_block_sizes = (
        float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) <= 0
    )
    if (
        uses_avg_block_sizes
        and int(initial_partitions or get_conf("spark.sql.shuffle.partitions")) > 2000
    ):
        missing_keys.append("spark.shuffle.accurateBlockSkewedFactor")
    return {key: SETTINGS[key] for key in missing_keys}


@cache
def warn_about_settings(spark: SparkSession) -> None:
    """Warn once per session about any settings returned by `get_missing_skew_settings`."""
    if missing_settings := get_missing_skew_settings(spark):
        log.warning(
            "One task will get all rows of a crowded join key unless the session has %s",
            missing_settings,
        )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at about 1 MB for the session, unless a limit is already set.

    Spark's default lets a batch of strings grow to 64 MB. Each batch is held both off-heap and in the Python
    worker, and both retain that memory after the task ends. A row that exceeds the limit is still sent whole.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "1m")


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` across all cores if it has fewer partitions than cores, as small tables do."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
