"""Write and read a report as a directory of JSON Lines or XML files, for results too large for one document."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bunkhouse.functions.text import xml_text
from bunkhouse.operators.constraints import project_to_schema
from bunkhouse.sinks.formats import (
    XML_READ_OPTIONS,
    validate_report_name,
    get_layout,
    xml_schema,
)
from bunkhouse.storage.files import FileSystem

log = logging.getLogger(__name__)

# Each XML file is read by a single task, so cap its size regardless of how large the report is.
_ROWS_PER_XML_FILE = 1_000_000


def write_folder(df: DataFrame, output: str, name: str, output_format: str) -> str:
    """Write `df` to the directory `<output>/<name>` and return that path.

    The output is staged and moved into place only once complete. An existing export is archived
    under `<output>/_replaced`, which Spark's readers ignore.
    """
    get_layout(output_format)
    validate_report_name(name)
    files = FileSystem(df.sparkSession, output)
    folder = f"{output}/{name}"
    with files.work_folder(output) as work_dir:
        staging_dir = f"{work_dir}/{name}"
        if output_format == "xml":
            _write_xml(df, files, staging_dir)
        else:
            df.write.json(staging_dir, ignoreNullFields=False)
        if files.exists(folder):
            files.make_folder(f"{output}/_replaced")
            files.rename(folder, f"{output}/_replaced/{name}-{uuid4().hex}")
        files.rename(staging_dir, folder)
    log.info("Wrote %s", folder)
    return folder


def _write_xml(df: DataFrame, files: FileSystem, folder: str) -> None:
    text_df = df.select(
        *(xml_text(F.col(column)).alias(column) for column in df.columns)
    )
    text_df.write.save(
        folder,
        "xml",
        rootTag="Result",
        rowTag="data",
        indent="",
        maxRecordsPerFile=_ROWS_PER_XML_FILE,
    )
    # Spark writes the first part file even if it has no rows, leaving a zero-byte file that is not well-formed XML.
    first_part = f"{folder}/{files.names(folder)[0]}"
    if not files.size(first_part):
        files.write(f"{folder}/_empty", b"<Result/>\n")
        files.replace_file(f"{folder}/_empty", first_part)


def read_folder(
    spark: SparkSession, folder: str, output_format: str, columns: str
) -> DataFrame:
    """Read a directory written by `write_folder`. In XML, nulls are read back as the string `None`."""
    get_layout(output_format)
    schema = StructType.fromDDL(columns)
    if output_format == "xml":
        return project_to_schema(
            spark.read.load(folder, "xml", xml_schema(schema), **XML_READ_OPTIONS),
            schema,
        )
    return spark.read.json(folder, schema, mode="FAILFAST")
