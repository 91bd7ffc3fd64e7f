"""Split a corpus into size-bounded shards using extendible hashing.

Each shard holds the documents that share a hash prefix. An oversized shard splits on the next hash
bit without affecting other shards, so a document is reassigned only when its own shard overflows
(Fagin, Nievergelt, Pippenger and Strong, "Extendible Hashing", TODS 1979).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunkhouse.operators.joins import broadcast_if_small, aggregate_for_join
from bunkhouse.operators.running import with_row_numbers
from bunkhouse.storage.scratch import materialize, materialize_counted
from bunkhouse.storage.steps import shuffles_released

SHARD_BYTES = 32 << 20

_HASH_BITS = 63
# Prefix bits added per iteration, only for the directory slots that need further splitting.
_EXTRA_BITS = 8


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add or replace the `shard` column of `docs`. Shard names are `h` followed by the binary hash prefix.

    Each shard holds at most `max_bytes` of UTF-8 text; a document above that limit gets its own shard.
    Null text counts as zero bytes. The hash covers `doc_id` and `text`, so null or duplicate ids do not
    cause skew. Rows that match on both columns have the same hash and spill into numbered overflow
    shards such as `h0110-1`. All other columns are preserved, and empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError(f"A shard holds at least one byte, not {max_bytes}")
    df = docs.drop("shard").select(
        F.struct("*").alias("row"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _HASH_BITS).alias(
            "hash"
        ),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    with shuffles_released(docs.sparkSession):
        unassigned_df = materialize(df.drop("row"))
        total_bytes = unassigned_df.agg(F.sum("bytes")).first()[0] or 0
        min_depth, max_depth = 0, (total_bytes // max_bytes).bit_length() + 2
        df = df.withColumn("bucket", F.lit(None))
        has_overflow = False
        while True:
            directory_df, num_slots = materialize_counted(
                _build_bucket_directory(unassigned_df, min_depth, max_depth, max_bytes)
            )
            lookup_df = broadcast_if_small(
                directory_df.withColumnRenamed("bucket", "found"), num_slots
            )
            df = df.join(
                lookup_df,
                _hash_prefix("hash", _HASH_BITS, max_depth) == F.col("slot"),
                "left",
            )
            df = df.withColumn("bucket", F.coalesce("bucket", "found")).drop(
                "slot", "found"
            )
            needs_split, found_overflow = directory_df.agg(
                F.bool_or(F.isnull("bucket")), F.bool_or("bucket.overflows")
            ).first()
            has_overflow |= bool(found_overflow)
            if not needs_split:
                break
            pending_slots_df = broadcast_if_small(
                directory_df.where("bucket IS NULL"), num_slots
            )
            join_condition = _hash_prefix("hash", _HASH_BITS, max_depth) == F.col(
                "slot"
            )
            unassigned_df = materialize(
                unassigned_df.join(pending_slots_df, join_condition, "left_semi")
            )
            min_depth, max_depth = max_depth + 1, min(
                max_depth + _EXTRA_BITS, _HASH_BITS
            )

        prefix = F.left(F.lpad(F.bin("hash"), _HASH_BITS, "0"), "bucket.depth")
        df = df.withColumn("shard", F.concat(F.lit("h"), prefix))
        return (_with_overflow_shards(df, max_bytes) if has_overflow else df).select(
            "row.*", "shard"
        )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per `shard=<name>` partition to the new directory `path` and read the result back."""
    sharded_df = assign_shards(docs, max_bytes)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _build_bucket_directory(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each `max_depth`-bit `slot` to the shallowest `bucket`, from `min_depth` on, that needs no split.

    The bucket is null if the slot itself must be split. `overflows` flags an oversized bucket with a single hash.
    """
    agg_exprs = [
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    hashes_df = df.withColumns({"lowest": F.col("hash"), "highest": F.col("hash")})
    slots_df = hashes_df.groupBy(
        _hash_prefix("hash", _HASH_BITS, max_depth).alias("slot")
    ).agg(*agg_exprs)
    prefixes_df = slots_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    prefixes_df = prefixes_df.withColumn(
        "prefix", _hash_prefix("slot", max_depth, "depth")
    )
    within_limit = F.col("bytes") <= max_bytes
    bucket = F.when(
        within_limit | F.expr("lowest = highest"),
        F.struct("depth", (~within_limit).alias("overflows")),
    )
    buckets_df = aggregate_for_join(
        prefixes_df, ["depth", "prefix"], *agg_exprs
    ).select("depth", "prefix", bucket.alias("bucket"))
    return (
        prefixes_df.join(buckets_df, ["depth", "prefix"])
        .groupBy("slot")
        .agg(F.min("bucket").alias("bucket"))
    )


def _hash_prefix(column: str, total_bits: int, prefix_bits: int | str) -> Column:
    return F.expr(f"shiftright({column}, {total_bits} - {prefix_bits})")


def _with_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    overflow_df = materialize(
        df.where("bucket.overflows").withColumn("copy", F.monotonically_increasing_id())
    )
    suffix = F.expr(f"nullif((place - 1) div greatest({max_bytes:d} div bytes, 1), 0)")
    resharded_df = with_row_numbers(
        overflow_df, ["copy"], "place", ["hash"]
    ).withColumn("shard", F.concat_ws("-", "shard", suffix))
    return df.where("NOT bucket.overflows").unionByName(
        resharded_df.select(*df.columns)
    )
