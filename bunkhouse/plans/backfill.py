"""Backfill the two age reports for multiple dates in a single pass over the students."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bunkhouse.functions.ages import (
    encode_birthday,
    round_to_integer,
    age_from_encoded_birthday,
)
from bunkhouse.operators.shortlist import SortOrder, select_top_n_candidates
from bunkhouse.plans.reports import room_labels


@dataclass(frozen=True)
class _TopNReport:
    """Specification of a top-N report for a single as-of date."""

    as_of: date
    report: str
    length: int
    largest_first: bool

    @property
    def column(self) -> str:
        return f"{self.report}_{self.as_of:%Y%m%d}"

    @property
    def order(self) -> SortOrder:
        return [
            (self.column, "descending" if self.largest_first else "ascending"),
            ("room_id", "ascending"),
        ]

    @property
    def entry(self) -> str:
        """SQL struct expression for a room's entry in this report."""
        return (
            f"struct(DATE '{self.as_of}' AS as_of, '{self.report}' AS report, {self.length:d} AS length, "
            f"{self.column} AS measure, {-1 if self.largest_first else 1} * {self.column} AS rank_by)"
        )


def age_reports_by_date(
    rooms: DataFrame,
    students: DataFrame,
    dates: Sequence[date],
    youngest: int = 6,
    widest: int = 5,
) -> DataFrame:
    """Return the `youngest` rooms by average age and the `widest` by age difference for each date.

    Only one row per room is shuffled. It holds the mean age for each date, plus the earliest and
    latest birthdays, from which the age difference on any date can be derived.
    """
    if not dates:
        raise ValueError("A backfill needs at least one date")
    encoded_birthday = F.col("born")
    measures = {}
    for as_of in dates:
        average_age = round_to_integer(
            F.avg(age_from_encoded_birthday(encoded_birthday, as_of))
        )
        age_difference = age_from_encoded_birthday(
            F.min(encoded_birthday), as_of
        ) - age_from_encoded_birthday(F.max(encoded_birthday), as_of)
        measures[
            _TopNReport(as_of, "by_minimal_average_age", youngest, largest_first=False)
        ] = average_age
        measures[
            _TopNReport(as_of, "by_age_difference", widest, largest_first=True)
        ] = age_difference

    totals = (
        students.select(
            F.expr("room AS room_id"), encode_birthday(F.col("birthday")).alias("born")
        )
        .groupBy("room_id")
        .agg(*(measure.alias(report.column) for report, measure in measures.items()))
    )
    max_limit = max(youngest, widest)
    candidates = select_top_n_candidates(
        room_labels(rooms).join(totals, "room_id", "left"),
        [report.order for report in measures],
        max_limit,
    )
    # Filtering the row number against a constant lets each task apply the limit before the shuffle.
    rank_window = Window.partitionBy("as_of", "report").orderBy(
        F.asc_nulls_last("rank_by"), "room_id"
    )
    return (
        candidates.selectExpr(
            "room_id",
            "room_name",
            f"inline(array({', '.join(report.entry for report in measures)}))",
        )
        .where("measure IS NOT NULL OR report = 'by_age_difference'")
        .withColumn("row_pos", F.row_number().over(rank_window))
        .where(f"row_pos <= {max_limit:d} AND row_pos <= length")
        .selectExpr(
            "as_of",
            "report",
            "CAST(row_pos AS bigint)",
            "room_id",
            "room_name",
            "measure",
        )
    )
