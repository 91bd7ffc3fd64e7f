"""A table with one current row per key, for incrementally updated lists and summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.operators.constraints import first_per_key
from bunkhouse.storage.table import Table


class KeyedTable:
    """A view `name` of the latest row for each `key` in the backing table `rows`.

    An upsert appends only the rows that changed, so its cost does not grow with the table.
    """

    def __init__(self, name: str, rows: Table, key: Sequence[str]):
        self.name = name
        self.rows = rows
        self._key = list(key)
        rows.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} AS SELECT newest.* "
            f"FROM (SELECT max_by(struct(*), batch) AS newest FROM {rows.name} GROUP BY {', '.join(key)})"
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in `keys_df`."""
        df = self.rows.read()
        if keys_df is not None:
            df = df.join(keys_df.select(*self._key), self._key, "left_semi")
        return (
            first_per_key(df, self._key, -F.col("batch"))
            if len(self.rows.batches()) > 1
            else df
        )

    def upsert(
        self, rows: DataFrame, batch_number: int | None = None, label: str = ""
    ) -> DataFrame:
        """Upsert `rows`, which must have at most one row per key, and return them as stored."""
        return self.rows.append(rows, batch_number, label)

    def compact(self) -> None:
        """Rewrite the table without superseded rows."""
        self.rows.rewrite(self.read())
