"""Test approximate queries against exact results, and fitted models against brute force or held-out ground truth."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow.parquet as pq
import pytest

from bunkhouse.operators import slips
from bunkhouse.plans import linkage, sketches
from bunkhouse.plans.linkage import link_students
from bunkhouse.queries import estimates
from tests import model
from tests.conftest import sample_data_dir
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, make_df, collect_tuples, write_data_dir


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return sample_data_dir("sf0.1")
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=10)
    )


def read_table_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    keys_by_period = defaultdict(list)
    for sent_at, *keys in read_table_rows(
        folder, "student_records", "sent_at", "id", "room"
    ):
        for period in ["all", *([str(sent_at.date())] if sent_at else [])]:
            keys_by_period[period].append(keys)

    result = collect_tuples(estimates.approx_daily_distinct_keys(spark, folder))

    assert to_multiset(row[:2] for row in result) == to_multiset(
        (period, len(records)) for period, records in keys_by_period.items()
    )
    for period, _, *counts in result:
        for estimate, values in zip(counts, zip(*keys_by_period[period])):
            exact = len(set(values) - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantiles_are_observed_birthdays_within_rank_error(spark, folder):
    birthdays = defaultdict(list)
    for birthday, sex in sorted(read_table_rows(folder, "students", "birthday", "sex")):
        birthdays[sex].append(birthday)

    result = collect_tuples(estimates.approx_birthday_quantiles(spark, folder))

    assert to_multiset(row[:2] for row in result) == to_multiset(
        (sex, pct) for sex in "FM" for pct in (1, 5, 25, 50, 75, 95, 99)
    )
    for sex, pct, count, birthday in result:
        lower_rank = bisect_left(birthdays[sex], birthday)
        upper_rank = bisect_right(birthdays[sex], birthday)
        assert count == len(birthdays[sex]) and lower_rank < upper_rank
        assert (
            lower_rank <= (pct / 100 + 0.001) * count + 1
            and upper_rank >= (pct / 100 - 0.001) * count - 1
        )


def test_crowded_rooms_include_all_heavy_hitters_and_no_infrequent_rooms(spark, folder):
    counts = Counter(
        room
        for (room,) in read_table_rows(folder, "student_records", "room")
        if room is not None
    )
    room_names = dict(read_table_rows(folder, "rooms", "id", "name"))
    error_bound = counts.total() / 1000

    result = collect_tuples(estimates.approx_crowded_rooms(spark, folder))

    assert {room for room, count in counts.items() if count >= 2 * error_bound} <= {
        row[0] for row in result
    }
    for room, name, estimate in result:
        assert (
            counts[room] >= error_bound
            and abs(estimate - counts[room]) <= error_bound
            and name == room_names.get(room)
        )


def squared_distances(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def converged_k_means(points, seed):
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 6:
        min_sq_distances = ((points[:, None] - centroids) ** 2).sum(2).min(1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    while True:
        labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        new_centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
        if np.array_equal(new_centroids, centroids):
            return labels
        centroids = new_centroids


def test_profile_clustering_cost_is_close_to_best_of_ten_k_means_runs(spark, folder):
    result_pdf = estimates.room_profile_clusters(spark, folder).toPandas()

    student_counts = Counter(
        room for (room,) in read_table_rows(folder, "students", "room")
    )
    assert to_multiset(
        zip(result_pdf.room_id, result_pdf.number_of_students)
    ) == to_multiset(student_counts.items())
    assert set(result_pdf.profile) <= set(range(6))
    features = result_pdf[["mean_age", "age_difference", "female_share"]]
    points = np.column_stack([np.log(result_pdf.number_of_students), features])
    points = (points - points.mean(0)) / points.std(0)
    best_cost = min(
        squared_distances(points, converged_k_means(points, seed)) for seed in range(10)
    )
    assert squared_distances(points, result_pdf.profile.to_numpy()) <= 1.25 * best_cost


def test_rooms_with_identical_features_form_one_cluster(spark, tmp_path):
    rooms = [(room, f"R{room}") for room in range(3)]
    students = [(room, "S", datetime(2000, 1, 1), "F", room) for room in range(3)]
    result_df = estimates.room_profile_clusters(
        spark, write_data_dir(tmp_path, {"rooms": rooms, "students": students})
    )
    assert collect_tuples(result_df, "profile") == [(0,)] * 3


def add_typo(name, rng):
    pos = rng.randrange(len(name) - 1)
    prefix = name[:pos]
    char = name[pos]
    next_char = name[pos + 1]
    suffix = name[pos + 2 :]
    return (
        prefix
        + rng.choice(
            [next_char, "x" + next_char, char + "x" + next_char, next_char + char]
        )
        + suffix
    )


def test_linkage_meets_precision_and_recall_thresholds(spark, data_dir):
    # The incoming records are synthetic: stored students with a typo in the name, and
    # non-matches that combine one student's name with another's birthday.
    rng = Random(11)
    students = read_table_rows(data_dir, "students", *model.STUDENT_FIELDS)
    min_id_by_key = {}
    for student_id, name, birthday, sex, _ in sorted(students):
        min_id_by_key.setdefault((model.name_key(name), birthday, sex), student_id)
    records, true_links = [], set()
    for seq, (_, name, birthday, sex, room) in enumerate(rng.sample(students, 2000)):
        if seq < 400:
            true_links.add((seq, min_id_by_key[model.name_key(name), birthday, sex]))
        else:
            birthday = rng.choice(students)[2]
        records.append(
            (
                seq,
                1,
                None,
                -1 - seq,
                add_typo(model.name_key(name), rng),
                str(birthday),
                sex,
                room,
            )
        )

    links_df = link_students(
        make_df(spark, records, "student_records"), make_df(spark, students, "students")
    )

    predicted_links = set(collect_tuples(links_df, "seq", "stored_id"))
    assert len(predicted_links & true_links) >= 0.99 * len(true_links)
    assert len(predicted_links & true_links) >= 0.98 * len(predicted_links)


def test_linkage_returns_one_stored_id_per_eligible_record(spark):
    # The records are synthetic.
    birthday = datetime(2000, 1, 1)
    students = [
        (student_id, "Ana Vel", birthday, "F", 1) for student_id in range(5, 500)
    ] + [(1, "Bo", datetime(1999, 9, 9), "M", 1)]
    incoming = [
        (900, "ANA VÉL", "2000-01-01", None),
        (901, "Ana Vl", "2000-01-01", "f"),
        (902, "B", "1999-09-09", "M"),
    ]
    incoming += [
        (5, "Ana Vl", "2000-01-01", "F"),
        (None, "Ana Vl", "2000-01-01", "F"),
        (903, "Ana Vl", "unknown", "F"),
    ]
    incoming += [
        (910 + day, f"Stranger {day}", f"2001-01-{day}", "F") for day in range(10, 30)
    ]
    records = [(seq, 1, None, *fields, 1) for seq, fields in enumerate(incoming)]

    links_df = link_students(
        make_df(spark, records, "student_records"), make_df(spark, students, "students")
    )

    assert to_multiset(links_df, "id", "stored_id", "edit_distance") == to_multiset(
        [(900, 5, 0), (901, 5, 1), (902, 1, 1)]
    )


def test_linkage_treats_placeholder_birthday_as_uninformative(spark):
    # Names are synthetic codes from a space so small that most non-matches with the placeholder birthday resemble a stored student.
    rng = Random(12)
    placeholder = datetime(1900, 1, 1)

    def make_person(student_id):
        birthday = (
            placeholder
            if student_id % 3 == 0
            else datetime(1980, 1, 1) + timedelta(days=student_id)
        )
        return student_id, f"{rng.randrange(10_000):04}", birthday, "F", 1

    students = list(map(make_person, range(3000)))
    non_matches = list(map(make_person, range(3000, 6000)))
    true_matches = [
        (student_id, name[1:], *rest) for student_id, name, *rest in students[1:150:3]
    ]
    records = [
        (seq, 1, None, -1 - seq, name, str(birthday), *rest)
        for seq, name, birthday, *rest in true_matches + non_matches
    ]

    links_df = link_students(
        make_df(spark, records, "student_records"), make_df(spark, students, "students")
    )

    assert to_multiset(links_df, "seq", "stored_id") == to_multiset(
        (student_id, student_id) for student_id, *_ in true_matches
    )


def test_linkage_rejects_coincidental_matches(spark):
    # Names are synthetic codes from a space so small that most non-matches are one edit away from a stored name.
    rng = Random(12)

    def make_person():
        return (
            f"{rng.randrange(10_000):04}",
            datetime(2000, 1, rng.randint(1, 20)),
            "F",
            1,
        )

    students = [(student_id, *make_person()) for student_id in range(3000)]
    non_matches = [make_person() for _ in range(2000)]
    records = [
        (seq, 1, None, -1 - seq, name, str(birthday), *rest)
        for seq, (name, birthday, *rest) in enumerate(non_matches)
    ]
    assert link_students(
        make_df(spark, records, "student_records"), make_df(spark, students, "students")
    ).isEmpty()


def test_linkage_skips_deletion_variant_join_for_names_sharing_only_one_half(
    spark, monkeypatch
):
    # The records are synthetic. All have the same birthday, and share their first and last names with many others.
    birthday = datetime(2000, 1, 1)
    name_parts = [letter * 8 for letter in ascii_lowercase[:21]]
    names = list(map(" ".join, product(name_parts, name_parts)))
    students = [
        (student_id, name, birthday, "F", 1)
        for student_id, name in enumerate([*names[::2], "Ana Vel"])
    ]
    incoming_names = ["Ana Vl", names[0], *names[1::2]]
    records = [
        (seq, 1, None, -1 - seq, name, str(birthday), "F", 1)
        for seq, name in enumerate(incoming_names)
    ]
    original_shortened = linkage._shortened
    join_input_counts = []

    def spy_shortened(people_df):
        join_input_counts.append(original_shortened(people_df).count())
        return original_shortened(people_df)

    monkeypatch.setattr(linkage, "_shortened", spy_shortened)
    links_df = link_students(
        make_df(spark, records, "student_records"), make_df(spark, students, "students")
    )

    assert to_multiset(links_df, "name", "stored_name") == to_multiset(
        [("Ana Vl", "Ana Vel"), (names[0], names[0])]
    )
    assert join_input_counts == [2, 2]


@pytest.mark.parametrize("block_people", [slips.BLOCK_PEOPLE, 25])
def test_candidate_pairs_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_people
):
    # Synthetic names use a small alphabet with edge-case characters, so many are one edit apart.
    rng = Random(13)
    birthdays = [datetime(1000, 1, 1)] * 20 + [
        datetime(2000, 1, 1),
        datetime(9999, 1, 1),
    ]
    monkeypatch.setattr(slips, "BLOCK_PEOPLE", block_people)
    monkeypatch.setattr(slips, "_TURN_PEOPLE", 600)

    def make_person():
        return (
            "".join(rng.choices("ab\0🏠", k=rng.randrange(8))),
            rng.choice(birthdays),
            "F",
        )

    def get_deletion_variants(name, pos):
        return {name, name[:pos] + name[pos + 1 :], name[: pos + 1] + name[pos + 2 :]}

    stored = [make_person() for _ in range(400)]
    incoming = {make_person() for _ in range(400)}
    schema = "name_key string, birthday timestamp_ntz, sex string"
    incoming_df = make_df(spark, list(incoming), schema).selectExpr(
        "*", "false AS decoy"
    )
    stored_df = make_df(
        spark,
        [(*row, stored_id) for stored_id, row in enumerate(stored)],
        f"{schema}, stored_id bigint",
    )

    pairs_df = linkage._find_candidate_pairs(
        incoming_df, stored_df.selectExpr("*", "name_key AS stored_name")
    )

    assert to_multiset(pairs_df, "name_key", "stored_id") == to_multiset(
        (incoming_row[0], stored.index(stored_row))
        for incoming_row, stored_row in product(incoming, set(stored))
        if incoming_row[1] == stored_row[1]
        and any(
            get_deletion_variants(incoming_row[0], pos)
            & get_deletion_variants(stored_row[0], pos)
            for pos in range(8)
        )
    )


def test_sketches_from_many_tasks_merge_in_two_levels(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 3)
    timestamp_expr = (
        "TIMESTAMP_NTZ '1000-01-01 00:00:00' + make_dt_interval(0, 0, 0, id)"
    )
    columns = (
        "id",
        "if(id % 2 = 0, 0, id) AS room",
        "'F' AS sex",
        f"{timestamp_expr} AS birthday",
        f"{timestamp_expr} AS sent_at",
    )
    df = spark.range(0, 100, numPartitions=10).selectExpr(*columns)
    assert collect_tuples(sketches.daily_distinct_keys(df).where("period = 'all'")) == [
        ("all", 100, 100, 51)
    ]
    assert (
        str(sketches.birthday_quantiles(df, [50]).first().birthday)
        == "1000-01-01 00:00:49"
    )
    assert collect_tuples(
        sketches.frequent_rooms(df, make_df(spark, [], "rooms"), 0.1)
    ) == [(0, None, 50)]
