"""Record linkage between stored students and incoming records with a new id and a possibly misspelt name.

There are no labelled matches, so match probabilities are estimated from decoys (Elias and Gygi,
"Target-decoy search strategy", Nature Methods 2007). A decoy combines an incoming name with
another incoming student's birthday, so any match it produces is due to chance. If 100 real
records and 5 decoys share a match pattern, about 95 of the 100 are true matches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bunkhouse.functions.names import with_name_key
from bunkhouse.operators.constraints import coerce, first_per_key
from bunkhouse.operators.joins import prefilter_by_keys, aggregate_for_join
from bunkhouse.operators.slips import with_deletion_positions
from bunkhouse.schema import STUDENTS
from bunkhouse.storage.scratch import materialize, materialize_counted
from bunkhouse.storage.steps import shuffles_released

_PERSON_COLUMNS = ["name_key", "birthday", "sex"]
_MATCH_FEATURES = ["edit_distance", "length_change", "sex_differs", "birthday_crowding"]
_DECOY_POOL_SIZE = 1000


def link_students(
    student_records: DataFrame, students: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return the best match above `min_probability` among stored students for each record with a new id.

    A match has the same birthday and a name within one edit: a deletion, insertion, substitution
    or adjacent transposition. `edit_distance` is 0 when the names differ at most in case and
    accents. A person stored under multiple ids is identified by the lowest one.
    """
    linkable_records = coerce(student_records, STUDENTS).where(
        "id IS NOT NULL AND trim(name) != '' AND birthday IS NOT NULL"
    )
    new_records = linkable_records.join(
        students.select("id"), "id", "left_anti"
    ).fillna("", ["sex"])
    stored = with_name_key(students).selectExpr(
        "id AS stored_id", "name AS stored_name", *_PERSON_COLUMNS
    )
    # A very common birthday, such as a placeholder, is weaker evidence of a match than a rare one.
    birthday_frequency = aggregate_for_join(
        students, ["birthday"], F.expr("floor(log10(count(*))) AS birthday_crowding")
    )
    with shuffles_released(students.sparkSession):
        records, row_count = materialize_counted(
            with_name_key(new_records).select("seq", "id", "name", *_PERSON_COLUMNS)
        )
        incoming = materialize(
            _with_decoys(
                materialize(records.select(*_PERSON_COLUMNS).distinct()), row_count
            )
        )
        pairs = materialize(
            _find_candidate_pairs(incoming, stored).join(birthday_frequency, "birthday")
        )

        likely_matches = _with_match_probability(pairs).where(
            F.col("probability") > min_probability
        )
        best_per_person = first_per_key(
            likely_matches,
            _PERSON_COLUMNS,
            F.expr("struct(-probability, edit_distance, stored_id)"),
        )
        best_matches, match_count = materialize_counted(best_per_person)
    links = prefilter_by_keys(
        records, best_matches.select(*_PERSON_COLUMNS), match_count
    ).join(best_matches, _PERSON_COLUMNS)
    return links.select(
        "seq", "id", "name", "stored_id", "stored_name", "edit_distance", "probability"
    )


def _with_match_probability(pairs: DataFrame) -> DataFrame:
    """Return non-decoy pairs with a `probability` of 1 minus their match pattern's estimated false discovery rate."""
    # A pseudocount of 0.5 decoys prevents overconfidence in rare match patterns.
    probability = F.expr(
        "1D - (count_if(decoy) + 0.5D) / (count_if(NOT decoy) + 1) AS probability"
    )
    # Each feature has low cardinality, so there are at most a few hundred patterns to broadcast.
    return pairs.where("NOT decoy").join(
        F.broadcast(pairs.groupBy(*_MATCH_FEATURES).agg(probability)), _MATCH_FEATURES
    )


def _with_decoys(people: DataFrame, size: int) -> DataFrame:
    """Add a decoy per person by rotating birthdays within hash buckets. `size` is an upper bound on the row count."""
    person_hash = F.xxhash64(*_PERSON_COLUMNS)
    bucket_window = Window.partitionBy(
        F.pmod(person_hash, F.lit(size // _DECOY_POOL_SIZE + 1))
    ).orderBy(person_hash)
    decoy_birthday = F.coalesce(
        F.lead("birthday").over(bucket_window), F.first("birthday").over(bucket_window)
    )
    return (
        people.withColumn(
            "birthdays",
            F.array("birthday", F.nullif(decoy_birthday, F.col("birthday"))),
        )
        .selectExpr("name_key", "sex", "posexplode(birthdays) AS (index, birthday)")
        .where("birthday IS NOT NULL")
        .selectExpr(*_PERSON_COLUMNS, "index = 1 AS decoy")
    )


def _find_candidate_pairs(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Pair incoming and stored people who have the same birthday and names at most one edit apart.

    Such names are equal after deleting at most one character from each, at the same or adjacent
    positions. People are deduplicated first, and only near-identical names share a deletion variant,
    so a very common birthday or name never causes a join explosion. Only the variants retained by
    `with_deletion_positions` are joined, since one row per character would be many times the input size.
    """
    people = incoming.withColumn("is_stored", F.lit(False)).unionByName(
        stored.where("birthday IS NOT NULL").withColumn("is_stored", F.lit(True)),
        allowMissingColumns=True,
    )
    candidates = with_deletion_positions(people)
    deletion_positions = F.collect_set("gap").alias("gaps")
    stored = first_per_key(
        candidates.where("is_stored"), _PERSON_COLUMNS, "stored_id", deletion_positions
    ).select(*stored.columns, "gaps")
    incoming_variants = _shortened(
        candidates.where("NOT is_stored")
        .groupBy(*incoming.columns)
        .agg(deletion_positions)
    )
    stored_variants = _shortened(stored).withColumnsRenamed(
        {"name_key": "stored_key", "sex": "stored_sex", "gap": "stored_gap"}
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it could wrongly broadcast either side.
    pairs = incoming_variants.join(
        stored_variants.hint("merge"), ["birthday", "shortened"]
    ).where("(abs(gap - stored_gap) > 1) IS NOT TRUE")
    return (
        pairs.drop("shortened", "gap", "stored_gap")
        .distinct()
        .selectExpr(
            *_PERSON_COLUMNS,
            "decoy",
            "stored_id",
            "stored_name",
            "levenshtein(name_key, stored_key) AS edit_distance",
            "length(name_key) - length(stored_key) AS length_change",
            "sex NOT IN ('', stored_sex) AS sex_differs",
        )
    )


def _shortened(people: DataFrame) -> DataFrame:
    """Explode `gaps` into name variants with the character at `gap` deleted. `gap` is null for an unchanged name."""
    return people.selectExpr("*", "explode(gaps) AS gap").selectExpr(
        *people.drop("gaps").columns,
        "concat(left(name_key, gap), substring(name_key, gap + 2)) AS shortened",
        "nullif(gap, length(name_key)) AS gap",
    )
