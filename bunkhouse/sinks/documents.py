"""Write and read multiple reports as a single JSON or XML document.

Executors sort, serialize and write the rows in parallel, and the part files are then concatenated in
order. Rows are newline-terminated, so a document of any size can also be read back in parallel.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.operators.joins import broadcast_if_small
from bunkhouse.session import run_concurrently
from bunkhouse.sinks.formats import DocumentLayout, validate_report_name, get_layout
from bunkhouse.sources.lines import read_lines
from bunkhouse.storage.files import FileSystem
from bunkhouse.storage.joining import concat_files

log = logging.getLogger(__name__)


def write_document(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    folder: str,
    output_format: str,
) -> str:
    """Write sorted reports to `<folder>/result.<format>` and return that path.

    An existing document is replaced only once the new one is complete.
    """
    layout = get_layout(output_format)
    for name in reports:
        validate_report_name(name)
    files = FileSystem(spark, folder)
    output_path = f"{folder}/result.{output_format}"
    with files.work_folder(folder) as work_dir:
        writes = (
            partial(_write_rows, rows, layout, files, f"{work_dir}/{name}")
            for name, rows in reports.items()
        )
        part_files = dict(zip(reports, run_concurrently(spark, *writes)))
        concat_files(
            spark,
            _build_document_chunks(layout, part_files),
            f"{work_dir}/result.joined",
        )
        files.replace_file(f"{work_dir}/result.joined", output_path)
    log.info("Wrote %s", output_path)
    return output_path


def _write_rows(
    rows: DataFrame, layout: DocumentLayout, files: FileSystem, folder: str
) -> list[str]:
    """Write one row per line and return the paths of the non-empty part files, in order."""
    # The low 33 bits of the ID are the row index within a partition, and each partition is written to one file.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    line = F.concat(
        F.when(is_first_row, "").otherwise(layout.separator),
        layout.write_row(rows.columns),
    )
    rows.select(line).write.option("maxRecordsPerFile", 0).text(
        folder, compression="none"
    )
    file_names = sorted(files.names(folder), key=lambda name: int(name.split("-")[1]))
    return [f"{folder}/{name}" for name in file_names if files.size(f"{folder}/{name}")]


def _build_document_chunks(
    layout: DocumentLayout, part_files: Mapping[str, Sequence[str]]
) -> list[str | bytes]:
    """Return the document's chunks in order: part file paths and the literal bytes around them."""
    separator = layout.separator.encode()
    chunks = [layout.start.encode()]
    for report_index, (name, paths) in enumerate(part_files.items()):
        chunks += [
            separator if report_index else b"",
            f"{layout.before_name}{name}{layout.after_name}".encode(),
        ]
        for part_index, path in enumerate(paths):
            chunks += [separator if part_index else b"", path]
        chunks.append(layout.report_end.encode())
    return [chunk for chunk in [*chunks, layout.end.encode()] if chunk]


def read_document(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Read a document written by `write_document` into rows of `report_pos`, `report`, `row_pos` and `columns`.

    Positions are 1-based, and columns missing from a report are null.
    """
    layout = get_layout(path.rpartition(".")[2])
    prefix_pattern = rf"^(?:\Q{layout.start}\E|\Q{layout.separator}\E)"
    header_pattern = rf"\Q{layout.before_name}\E(\w+)\Q{layout.after_name}\E"
    lines = read_lines(spark, path)

    # Each report starts with a header containing its name, followed by its rows on consecutive lines.
    name = F.regexp_extract("line", prefix_pattern + header_pattern, 1)
    headers_agg = F.collect_list(F.when(name != "", F.struct("scan_id", name)))
    split_stats = (
        lines.groupBy("split")
        .agg(F.min("scan_id"), F.count("*"), headers_agg)
        .collect()
    )
    offsets, headers, line_no = {}, [], 1
    for split, first_id, line_count, split_headers in sorted(split_stats):
        offsets[split], line_no = line_no - first_id, line_no + line_count
        headers += [(scan_id + offsets[split], name) for scan_id, name in split_headers]
    offsets_df = spark.createDataFrame(
        pa.table({"split": list(offsets), "shift": list(offsets.values())})
    )
    lines = lines.join(
        broadcast_if_small(offsets_df, len(offsets)), "split"
    ).selectExpr("scan_id + shift AS line_no", "line")

    report = F.lit(None).cast(
        "struct<report_pos: int, report: string, row_pos: bigint>"
    )
    for report_pos, (first_line, name) in enumerate(sorted(headers), 1):
        row_pos = F.col("line_no") - (first_line - 1)
        metadata = F.struct(
            F.lit(report_pos).alias("report_pos"),
            F.lit(name).alias("report"),
            row_pos.alias("row_pos"),
        )
        report = F.when(row_pos > 0, metadata).otherwise(report)

    text = F.regexp_replace("line", f"{prefix_pattern}(?:{header_pattern})?", "")
    rows = lines.where(text.startswith(layout.row_start))
    return rows.select(
        report.alias("place"), layout.read_row(text, columns).alias("row")
    ).select("place.*", "row.*")
