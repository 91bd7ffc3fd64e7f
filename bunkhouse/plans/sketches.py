"""Single-pass, fixed-size sketch aggregations for sizing a load and detecting data anomalies."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.operators.joins import prepare_lookup
from bunkhouse.plans.reports import room_labels

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# Sketches are merged in two stages: within groups of this many scan tasks, then across groups.
_TASKS_PER_MERGE = 1024

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def daily_distinct_keys(student_records: DataFrame) -> DataFrame:
    """Count records and estimate distinct students and rooms, per day and overall (`period` = `all`)."""
    daily_sketches = (
        _with_merge_group(student_records)
        .groupBy("merge", F.expr("CAST(sent_at AS date) AS day"))
        .agg(
            F.expr("count(*) AS records"),
            F.hll_sketch_agg("id", _REGISTER_BITS).alias("students"),
            F.hll_sketch_agg("room", _REGISTER_BITS).alias("rooms"),
        )
    )
    period_sketches = daily_sketches.selectExpr(
        "*", "explode(array(CAST(day AS string), 'all')) AS period"
    ).where("period IS NOT NULL")
    return period_sketches.groupBy("period").agg(
        F.expr("sum(records) AS record_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(students)) AS distinct_students"),
        F.expr("hll_sketch_estimate(hll_union_agg(rooms)) AS distinct_rooms"),
    )


def birthday_quantiles(
    students: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate the birthday at each percentile `pct` by sex, with a rank error of at most `rank_error`."""
    # A KLL sketch of size k has a worst-case rank error of about 3 / k.
    sketch_size = min(max(math.ceil(4 / rank_error), 8), 65_535)
    partial_sketches = (
        _with_merge_group(students.where("birthday IS NOT NULL"))
        .groupBy("merge", "sex")
        .agg(
            F.expr("count(*) AS students"),
            F.expr(
                f"kll_sketch_agg_bigint(timestampdiff(MICROSECOND, {_EPOCH}, birthday), {sketch_size}) AS sketch"
            ),
        )
    )
    ranks = ", ".join(f"{pct / 100}D" for pct in percentiles)
    quantiles_expr = f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(sketch, {sketch_size}), array({ranks}))"
    birthdays_expr = f"transform({quantiles_expr}, moment -> timestampadd(MICROSECOND, moment, {_EPOCH})) AS birthday"
    return (
        partial_sketches.groupBy("sex")
        .agg(F.expr("sum(students) AS student_count"), F.expr(birthdays_expr))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr("sex", "student_count", "inline(arrays_zip(pct, birthday))")
        .select("sex", "pct", "student_count", "birthday")
    )


def frequent_rooms(
    student_records: DataFrame, rooms: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return all room values with a relative frequency of at least `min_support`, and none below half of that.

    A frequent-items sketch with m counters has a count error of at most 3.5 / m of the records. It is
    sized for an error below a quarter of `min_support`, and the threshold is midway between the two bounds.
    """
    num_counters = math.ceil(16 / min_support)
    max_rooms = math.ceil(2 / min_support)
    grouped_records = _with_merge_group(
        student_records.where("room IS NOT NULL")
    ).groupBy("merge")
    partial_sketches = grouped_records.agg(
        F.expr("count(*) AS records"),
        F.expr(f"approx_top_k_accumulate(room, {num_counters}) AS sketch"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_rooms}) AS top"
    # Group by a constant: without a grouping key, a task with no sketch to combine would fail.
    top_k = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr("sum(records) AS records"), F.expr(top_k_expr)
    )
    heavy_hitters = (
        top_k.selectExpr("records", "inline(top) AS (room_id, estimated_records)")
        .where(F.col("estimated_records") >= F.col("records") * (0.75 * min_support))
        .drop("records")
    )
    room_names = prepare_lookup(
        room_labels(rooms), heavy_hitters.select("room_id"), max_rooms
    )
    return heavy_hitters.join(room_names, "room_id", "left").select(
        "room_id", "room_name", "estimated_records"
    )


def _with_merge_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "merge", F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")
    )
