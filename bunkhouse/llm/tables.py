"""Schemas and reader for the Parquet tables of a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bunkhouse.operators.constraints import project_to_schema
from bunkhouse.session import warn_about_settings

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) and cast it to its schema in `SCHEMAS`."""
    warn_about_settings(spark)
    return project_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        StructType.fromDDL(SCHEMAS[name]),
    )
