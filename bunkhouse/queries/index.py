"""Discovery of the predefined queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.queries import (
    audits,
    deliveries,
    estimates,
    exports,
    feeds,
    reports,
    upkeep,
)


def all_queries() -> list[Callable[[SparkSession, str], DataFrame]]:
    """Return every public function of the query modules, in definition order."""
    return [
        member
        for module in (reports, exports, deliveries, feeds, upkeep, audits, estimates)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]
