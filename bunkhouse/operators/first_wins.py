"""First-wins deduplication across multiple unique keys.

Inserting `(1, A)`, `(2, A)` and `(2, B)` sequentially keeps the first and the last, because a rejected
record does not reserve its keys. Deduplicating by one key and then by the other would lose `(2, B)`.
The problem is a greedy maximal matching (Blelloch, Fineman and Shun, "Greedy Sequential Maximal
Independent Set and Matching are Parallel on Average", SPAA 2012).

Each step finds records that are guaranteed to be kept and rejects those that conflict with them,
leaving a smaller instance of the same problem.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.operators.conflicts import (
    Keys,
    find_conflict_groups,
    with_first_occurrences,
)
from bunkhouse.operators.constraints import first_per_key
from bunkhouse.operators.joins import broadcast_if_small
from bunkhouse.operators.stretches import CHUNK_ROWS, resolve_conflicts_in_chunks
from bunkhouse.storage.scratch import materialize, materialize_counted


def deduplicate_by_keys(
    df: DataFrame, keys: Keys, order_col: str, stretch_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Keep each record unless it shares one of its `keys` with an earlier kept record.

    The input is materialized once, and later passes handle only numeric surrogate keys of conflicting records.
    Each pass splits those into chunks of at most `stretch_rows` and resolves what it can within each chunk,
    including every record that is the first occurrence of all its keys. The result is exact for any chunking.
    """
    df, row_count = materialize_counted(df)
    conflicts = with_first_occurrences(df, keys, order_col, row_count).where(
        "array_min(first_claims) IS NOT NULL"
    )
    decisions, pending_count = materialize_counted(
        resolve_conflicts_in_chunks(conflicts, [order_col], stretch_rows),
        F.isnull("kept"),
    )
    rejected = decisions.where("kept IS NOT TRUE").select(order_col)
    if pending_count:
        accepted = (
            part.select(order_col)
            for part in _resolve_pending_records(
                decisions, len(keys), order_col, stretch_rows
            )
        )
        rejected = rejected.join(
            reduce(DataFrame.union, accepted, rejected.limit(0)), order_col, "left_anti"
        )
    return df.join(
        broadcast_if_small(rejected, row_count), order_col, "left_anti"
    ).select(*df.columns)


def _resolve_pending_records(
    decisions: DataFrame, key_count: int, order_col: str, stretch_rows: int
) -> Iterator[DataFrame]:
    """Yield the records to keep among those the first pass left unresolved.

    A pass that fails to halve the pending records indicates long conflict chains. In that case, simple chains
    of any length are fully resolved before the next pass, and linked records are grouped so they share chunks.
    """
    key_cols = [f"claim_{i}" for i in range(key_count)]
    keys = [[name] for name in key_cols]
    key_exprs = [
        f"coalesce(first_claims[{i}], `{order_col}`) AS {name}"
        for i, name in enumerate(key_cols)
    ]
    previous_count = None
    while True:
        keyed = decisions.selectExpr(f"`{order_col}`", *key_exprs, "kept")
        pending = _drop_conflicting_records(
            keyed.where("kept IS NULL"), keyed.where("kept"), keys
        )
        (df, row_count), sort_cols = materialize_counted(pending.drop("kept")), [
            order_col
        ]
        if not row_count:
            return
        if previous_count and row_count > previous_count // 2:
            # A duplicate on all keys is always rejected, either by the original or by whatever rejected the original.
            df = materialize(first_per_key(df, key_cols, order_col))
            yield (
                accepted := materialize(_resolve_conflict_chains(df, keys, order_col))
            )
            df = materialize(_drop_conflicting_records(df, accepted, keys))
            groups = find_conflict_groups(df, keys, order_col).select(
                order_col, "group"
            )
            df = materialize(df.join(groups, order_col, "left"))
            sort_cols = ["group", order_col]
        annotated = with_first_occurrences(df, keys, order_col, row_count)
        decisions, pending_count = materialize_counted(
            resolve_conflicts_in_chunks(annotated, sort_cols, stretch_rows),
            F.isnull("kept"),
        )
        yield decisions.where("kept")
        if not pending_count:
            return
        previous_count = row_count


def _drop_conflicting_records(
    df: DataFrame, accepted: DataFrame, keys: Keys
) -> DataFrame:
    """Drop records that share any key with an accepted record."""
    for key in keys:
        df = df.join(accepted.select(*key), list(key), "left_anti")
    return df


def _resolve_conflict_chains(df: DataFrame, keys: Keys, order_col: str) -> DataFrame:
    """Use pointer jumping to find the records to keep in chains whose root has no earlier conflict.

    A record that conflicts with exactly one earlier record has the opposite outcome to it. Each link
    stores whether a record's outcome is `opposite` to that of its `anchor`, where a null anchor represents
    a kept record. Each iteration doubles the distance the links span. Links that lead to a record with
    several earlier conflicts are dropped, and their records stay unresolved.
    """
    nodes = materialize(
        with_first_occurrences(df, keys, order_col).selectExpr(
            f"`{order_col}` AS node", "first_claims"
        )
    )
    dependency_count = F.expr("size(filter(first_claims, claim -> claim < node))")
    second_occurrences = (
        nodes.selectExpr("node", "posexplode(first_claims) AS (key, anchor)")
        .where("anchor < node")
        .groupBy("key", "anchor")
        .agg(F.min("node").alias("node"))
    )
    dependents = second_occurrences.join(
        nodes.where(dependency_count == 1), "node", "left_semi"
    )
    links = dependents.selectExpr("node", "anchor", "true AS opposite").unionByName(
        nodes.where(dependency_count == 0).selectExpr("node", "false AS opposite"),
        allowMissingColumns=True,
    )
    while True:
        links, pending_count = materialize_counted(links, F.isnotnull("anchor"))
        if not pending_count:
            return df.join(
                links.where("NOT opposite").select(F.col("node").alias(order_col)),
                order_col,
                "left_semi",
            )
        next_links = links.selectExpr(
            "node AS anchor", "anchor AS next_anchor", "opposite AS next_opposite"
        )
        extended_links = links.join(next_links, "anchor").selectExpr(
            "node", "next_anchor AS anchor", "opposite != next_opposite AS opposite"
        )
        links = extended_links.unionByName(links.where("anchor IS NULL"))
