"""Detect records that conflict on unique keys.

A key is a list of columns. Keys must be non-null, and `order_col` must be numeric and unique per record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.operators.components import connected_components
from bunkhouse.operators.joins import broadcast_if_small, aggregate_for_join
from bunkhouse.storage.scratch import materialize

Keys = Sequence[Sequence[str]]


def with_first_occurrences(
    df: DataFrame, keys: Keys, order_col: str, max_rows: int | None = None
) -> DataFrame:
    """Add the array `first_claims`: for each key, the lowest `order_col` among records with the same key value.

    An entry is null if the key value is unique, which keeps the joins small for clean data.
    `max_rows` is an optional upper bound on the number of records.
    """
    first_cols = [f"_claim_{i}" for i in range(len(keys))]
    annotated = df
    for key, first_col in zip(keys, first_cols):
        key_stats = aggregate_for_join(
            df,
            key,
            F.min(order_col).alias(first_col),
            F.count(order_col).alias("_records"),
        )
        duplicate_keys = key_stats.where("_records > 1").drop("_records")
        annotated = annotated.join(
            broadcast_if_small(duplicate_keys, max_rows), list(key), "left"
        )
    return annotated.select(*df.columns, F.array(*first_cols).alias("first_claims"))


def find_conflict_groups(df: DataFrame, keys: Keys, order_col: str) -> DataFrame:
    """Return the records that share a key with another, assigning transitively linked records the same `group`.

    Avoids a pairwise self-join. Each record is represented by the first occurrence of one of its
    keys, and only records with several duplicate keys add edges, between those keys' first occurrences.
    """
    annotated = with_first_occurrences(df, keys, order_col).withColumn(
        "first_claims", F.array_compact("first_claims")
    )
    conflicts = materialize(
        annotated.where("size(first_claims) > 0").withColumn(
            "node", F.get("first_claims", 0)
        )
    )
    edges = conflicts.selectExpr("node AS a", "explode(first_claims) AS b")
    labelled = conflicts.join(connected_components(edges), "node", "left")
    return labelled.select(*df.columns, F.coalesce("component", "node").alias("group"))
