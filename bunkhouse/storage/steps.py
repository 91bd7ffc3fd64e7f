"""Limit the disk usage of jobs with many large steps."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when the query ends instead of waiting for garbage collection.

    Use this for steps that write their results to the shared directory, since their shuffle output is never reused.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
