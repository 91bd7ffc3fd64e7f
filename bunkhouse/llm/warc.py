"""Read and write web pages as WARC 1.1 archives (ISO 28500) with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.llm.warc_framing import MAX_HEADER_BYTES
from bunkhouse.llm.warc_reader import SPLIT_BYTES, read_warc
from bunkhouse.operators.joins import broadcast_if_small, aggregate_for_join
from bunkhouse.storage.files import FileSystem
from bunkhouse.storage.scratch import materialize, materialize_counted
from bunkhouse.storage.steps import shuffles_released

# Minimum payload size to deduplicate. Smaller payloads are cheaper to store again than to reference.
REVISIT_BYTES = 100

_RECORDS_PER_FILE = 100_000
_DEFAULT_URL = "about:blank"
_DIGEST_LABEL = "sha256:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    path: str,
    date: datetime | None = None,
    revisit_bytes: int = REVISIT_BYTES,
) -> None:
    """Write one record per row of `pages` to `.warc` files in the new directory `path`.

    Columns other than `page_id`, `url` and `html` are ignored, and empty input produces an empty archive.
    The payload is the full UTF-8 encoded `html`, or empty if `html` is null.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the smallest id gets a response record
    and the rest get revisit records. Null ids sort last, and rows tied for the smallest id are all responses.
    Whitespace and control characters in a URL are percent-encoded, and a URL that is null or too long
    for a header becomes `about:blank`. All records use the same `date`, which defaults to the current time.
    """
    spark = pages.sparkSession
    df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "coalesce(html, '') AS payload"
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    eligible_df = df.where(F.octet_length("payload") >= revisit_bytes)
    digest_stats_df = eligible_df.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")
    )
    with shuffles_released(spark):
        duplicates_df, count = materialize_counted(
            digest_stats_df.where("pages > 1").drop("pages")
        )
        records = df.join(
            broadcast_if_small(duplicates_df, count), "digest", "left"
        ).select(_format_record(date))
        records.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(
            path, "none", lineSep="\r\n\r\n"
        )
    fs = FileSystem(spark, path)
    for name in fs.names(path):
        fs.rename(f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc")


def read_pages(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the response and revisit records at `path`. Raises `ValueError` if an archive is corrupt.

    Returns `record_id`, `record_type`, `page_id`, `url`, `payload` and `refers_to_record`. For a revisit,
    `payload` is empty and `refers_to_record` is the id of the original response.
    """
    archives = read_warc(spark, path, split_bytes)
    if corruption := archives.breaks.first():
        raise ValueError(
            f"{corruption.path} has no whole record at byte {corruption.offset}"
        )
    return archives.records.where(
        "headers['warc-type'] IN ('response', 'revisit')"
    ).selectExpr(
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "try_cast(headers['page-id'] AS bigint) AS page_id",
        f"nullif(headers['warc-target-uri'], '{_DEFAULT_URL}') AS url",
        "substring(block, octet_length(substring_index(string(block), '\\r\\n\\r\\n', 1)) + 5) AS payload",
        "headers['warc-refers-to'] AS refers_to_record",
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per `read_pages` record.

    Size and SHA-256 are computed from the payload as read. A revisit inherits both from its response, and
    `refers_to` is that response's page id. All three are null if the response is missing from `records`.
    """
    payload_stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    metadata_df = materialize(records.withColumns(payload_stats).drop("payload", "url"))
    responses, revisits = (
        metadata_df.where(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    original = F.min(
        F.struct(F.col("page_id").alias("refers_to"), *payload_stats)
    ).alias("original")
    originals = aggregate_for_join(
        responses, ["record_id"], original
    ).withColumnRenamed("record_id", "refers_to_record")
    resolved_df = revisits.join(originals, "refers_to_record", "left").select(
        "page_id", "record_type", "original.*"
    )
    return responses.select("page_id", *payload_stats, "record_type").unionByName(
        resolved_df, allowMissingColumns=True
    )


def _format_record(date: datetime | None) -> Column:
    """Serialize a WARC record without its two trailing CRLFs. Headers with null values are omitted."""
    is_revisit = F.isnotnull("first_id") & ~F.col("first_id").eqNullSafe(
        F.col("page_id")
    )
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.octet_length("payload"))
    payload = F.when(is_revisit, "").otherwise(F.col("payload"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(
            f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": _target_uri(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit(_DIGEST_LABEL), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_id")),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(payload),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines),
        F.lit("\r\n\r\n"),
        http_header,
        payload,
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive its response's id without a lookup."""
    name_hash = F.md5(F.concat_ws(":", F.col(page_id_col).cast("string"), "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    def percent_encode(char: Column) -> Column:
        return F.when(char <= " ", F.format_string("%%%02X", F.ascii(char))).otherwise(
            char
        )

    encoded = F.when(
        url.rlike(r"[\x00-\x20]"),
        F.array_join(F.transform(F.split(url, ""), percent_encode), ""),
    ).otherwise(url)
    return F.coalesce(
        F.when(F.octet_length(url) <= MAX_HEADER_BYTES // 4, encoded),
        F.lit(_DEFAULT_URL),
    )
