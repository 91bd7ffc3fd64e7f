"""Compare the generic operators with brute-force results, using low thresholds to exercise the distributed paths."""

from collections import Counter
from itertools import accumulate
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bunkhouse.operators.components import connected_components
from bunkhouse.operators.conflicts import find_conflict_groups, with_first_occurrences
from bunkhouse.operators.constraints import coerce, first_per_key, project_to_schema
from bunkhouse.operators.first_wins import deduplicate_by_keys
from bunkhouse.operators.joins import BROADCAST_ROWS, semi_join_by_keys
from bunkhouse.operators.running import with_running_totals
from bunkhouse.operators.shortlist import select_top_n_candidates
from bunkhouse.operators.stretches import resolve_conflicts_in_chunks
from bunkhouse.schema import ROOMS
from tests import model
from tests.support import MANY_PARTITIONS, to_multiset, make_df, collect_tuples

KEYS = [["a"], ["b"]]


def make_records(spark, pairs):
    return make_df(
        spark,
        [(seq, a, str(b)) for seq, (a, b) in enumerate(pairs)],
        "turn bigint, a bigint, b string",
    )


def chain_pairs(length):
    """Return key pairs in which each pair shares a key with the previous one."""
    return [(i // 2, (i + 1) // 2) for i in range(length)]


def ladder_pairs(num_steps, start=0):
    """Return key pairs in which each retained pair after the first conflicts with earlier pairs on both keys."""
    return [
        (start + step + a, start + step + b)
        for step in range(num_steps)
        for a, b in ((0, 0), (0, 1), (1, 0))
    ]


def random_pairs(count, cardinality, seed):
    rng = Random(seed)
    return [
        (rng.randrange(cardinality), rng.randrange(cardinality)) for _ in range(count)
    ]


def collect_groups(rows):
    groups = {}
    for member, group in rows:
        groups.setdefault(group, set()).add(member)
    return set(map(frozenset, groups.values()))


def merge_overlapping_sets(sets):
    groups = set()
    for members in map(frozenset, sets):
        overlapping = {group for group in groups if group & members}
        groups = groups - overlapping | {members.union(*overlapping)}
    return groups


@pytest.mark.parametrize(
    ("pairs", "stretch_rows"),
    [
        pytest.param([], 10, id="nothing"),
        pytest.param([(1, "A"), (2, "B")], 10, id="no conflict"),
        pytest.param(
            [(1, "A"), (2, "A"), (2, "B")], 10, id="a skipped record claims nothing"
        ),
        pytest.param(
            [(0, 0)] + [(a, "crowded") for a in range(300)],
            10,
            id="crowded key behind a loser",
        ),
        pytest.param(random_pairs(900, 300, seed=1), 1000, id="random, one stretch"),
        pytest.param(random_pairs(900, 300, seed=2), 10, id="random, several passes"),
        pytest.param(chain_pairs(5000), 10_000, id="chain in one stretch"),
        pytest.param(
            [pair for pair in chain_pairs(300) for _ in range(2)],
            10,
            id="chain sent twice, beyond a stretch",
        ),
        pytest.param(
            [pair for start in range(0, 200, 10) for pair in ladder_pairs(8, start)],
            60,
            id="many ladders",
        ),
        pytest.param(ladder_pairs(40), 50, id="ladder beyond a stretch"),
    ],
)
def test_deduplicate_matches_sequential_inserts(spark, pairs, stretch_rows):
    records = make_records(spark, pairs)
    expected = model.first_wins(collect_tuples(records), itemgetter(1), itemgetter(2))
    assert to_multiset(
        deduplicate_by_keys(records.repartition(3), KEYS, "turn", stretch_rows)
    ) == to_multiset(expected)


def test_deduplicate_matches_model_with_many_partitions(spark, configure):
    configure(MANY_PARTITIONS)
    records = make_records(
        spark,
        [
            *random_pairs(300, 150, seed=3),
            *((-a - 1, -b - 1) for a, b in chain_pairs(200)),
        ],
    )
    expected = model.first_wins(collect_tuples(records), itemgetter(1), itemgetter(2))
    assert to_multiset(deduplicate_by_keys(records, KEYS, "turn")) == to_multiset(
        expected
    )


def test_chunks_are_bounded_and_leave_cross_chunk_conflicts_unresolved(spark):
    annotated = with_first_occurrences(
        make_records(spark, [*chain_pairs(6), (9, 9), (9, 8)]), KEYS, "turn"
    )
    kept_flags = [
        is_kept
        for _, is_kept in sorted(
            collect_tuples(
                resolve_conflicts_in_chunks(annotated, ["turn"], 4), "turn", "kept"
            )
        )
    ]
    assert kept_flags == [True, False, True, False, None, None, True, False]


def test_deduplicate_supports_multiple_and_composite_keys(spark):
    rng = Random(4)
    rows = [
        (seq, *(rng.randrange(limit) for limit in (90, 90, 3, 30)))
        for seq in range(200)
    ]
    records = make_df(spark, rows, "turn int, a int, b int, c int, d int")
    expected = model.first_wins(rows, itemgetter(1), itemgetter(2), itemgetter(3, 4))
    assert to_multiset(
        deduplicate_by_keys(
            records, [["a"], ["b"], ["c", "d"]], "turn", stretch_rows=10
        )
    ) == to_multiset(expected)


def test_connected_components_of_paths_stars_and_random_edges(spark):
    edges = [(node, node + 1) for node in range(1000, 1300)] + [
        (2000, leaf) for leaf in range(2001, 2200)
    ]
    edges += [(a, b) for a, b in random_pairs(200, 400, seed=5) if a != b]
    labels = collect_tuples(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    )
    assert collect_groups(labels) == merge_overlapping_sets(edges)
    assert len(labels) == len(dict(labels))


def test_conflict_groups_link_records_through_either_key(spark):
    pairs = random_pairs(200, 250, seed=6)
    key_groups = collect_groups(
        (seq, key) for seq, pair in enumerate(pairs) for key in enumerate(pair)
    )
    actual = collect_tuples(
        find_conflict_groups(make_records(spark, pairs), KEYS, "turn"), "turn", "group"
    )
    assert collect_groups(actual) == {
        group for group in merge_overlapping_sets(key_groups) if len(group) > 1
    }


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_carry_across_range_partitions(spark, configure, within):
    configure(MANY_PARTITIONS)
    rng = Random(7)
    rows = [
        (rng.choice([0, 5, 5, 5, 9]) if within else 0, step, rng.randint(-3, 9))
        for step in range(500)
    ]
    df = make_df(spark, rng.sample(rows, len(rows)), "team int, step int, amount int")
    expected = []
    for team in (0, 5, 9):
        team_rows = [row for row in rows if row[0] == team]
        expected += [
            (*row, total)
            for row, total in zip(team_rows, accumulate(row[2] for row in team_rows))
        ]
    assert to_multiset(
        with_running_totals(df, ["step"], {"total": F.col("amount")}, within)
    ) == to_multiset(expected)


def test_top_n_candidates_are_bounded_and_cover_every_sort_order(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "id", "id * 37 % 101 AS x", "if(id = 700, 1, NULL) AS y"
    )
    sort_orders = [
        [("x", "descending"), ("id", "ascending")],
        [("y", "ascending"), ("id", "ascending")],
    ]
    candidates = to_multiset(select_top_n_candidates(df, sort_orders, 3))
    assert candidates.total() <= 4 * 2 * 3
    assert to_multiset(df.orderBy(F.desc("x"), "id").limit(3)) <= candidates
    assert to_multiset(df.orderBy(F.asc_nulls_last("y"), "id").limit(3)) <= candidates


@pytest.mark.parametrize(
    "key", ["id - 500", "concat('é', id)", "struct(nullif(id, 0))"]
)
@pytest.mark.parametrize("bound", [1000, BROADCAST_ROWS, BROADCAST_ROWS + 1, None])
def test_semi_join_result_is_independent_of_row_count_bound(
    spark, configure, key, bound
):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    stored = spark.range(3000).selectExpr("id", f"{key} AS key")
    lookup_keys = (
        spark.range(50).selectExpr("id * id AS id").selectExpr(f"{key} AS key")
    )
    assert to_multiset(
        semi_join_by_keys(stored, lookup_keys, bound), "id"
    ) == to_multiset((i * i,) for i in range(50))
    assert semi_join_by_keys(stored, lookup_keys.limit(0), bound).isEmpty()


def test_project_matches_exact_names_and_fills_missing_columns_with_null(spark):
    records = make_df(spark, [("x", "A", 1)], "note string, Name string, id int")
    assert collect_tuples(
        project_to_schema(records, StructType.fromDDL(ROOMS.columns))
    ) == [(1, None)]


def test_coerce_flags_invalid_fields_but_not_nulls(spark):
    records = make_df(
        spark, [("1", "A"), ("x", "y" * 11), (None, None)], "id string, name string"
    )
    assert collect_tuples(coerce(records, ROOMS)) == [
        (1, "A", ""),
        (None, None, "id,name"),
        (None, None, ""),
    ]


def test_first_per_key_keeps_a_whole_record_even_with_nulls(spark):
    records = make_df(
        spark,
        [("late", 1, 2), (None, 1, 1), ("only", 2, 3)],
        "note string, id int, seq int",
    )
    assert to_multiset(first_per_key(records, ["id"], "seq")) == Counter(
        [(None, 1, 1), ("only", 2, 3)]
    )
