"""Test helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bunkhouse.sources.tables import SCHEMAS
from bunkhouse.storage.files import FileSystem

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# JSON number literals that a parser would reformat.
NUMBERS = [
    "12345678.5",
    "1.00000000000",
    "1.1",
    "1.10",
    "0.0001",
    "-0",
    "1e400",
    "1E+2",
    "-0.0",
    "9" * 1200,
]


def arrow_table(rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples. `schema` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_table(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of the input table `table_name`."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS[table_name]), path)


def write_data_dir(data_dir, tables):
    """Write all six input tables. Any table missing from `tables` is written empty."""
    for table_name in SCHEMAS:
        write_table(
            f"{data_dir}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_multiset(data, *columns):
    """Convert a DataFrame or an iterable of tuples to a multiset of rows."""
    return Counter(
        collect_tuples(data, *columns) if hasattr(data, "collect") else list(data)
    )


@contextmanager
def stop_at_write(table):
    """Inject a failure just before the enclosed job commits its next write to `table`."""
    original_rename = FileSystem.rename

    def rename_or_fail(fs, source, target):
        if f"/{table}/" in target:
            raise RuntimeError("stopped on purpose")
        original_rename(fs, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(FileSystem, "rename", rename_or_fail)
        yield


def populate_database(database, tables):
    """Load the `rooms` and `students` rows from `tables` into the database."""
    database.add_rooms(make_df(database.spark, tables["rooms"], "rooms"))
    database.add_students(make_df(database.spark, tables["students"], "students"))
    return database


def assert_stores(database, expected):
    """Assert that the database contains exactly the rows of `expected`, a `model.Tables`."""
    assert to_multiset(database.rooms(), "id", "name") == to_multiset(
        expected.rooms.values()
    )
    assert to_multiset(
        database.students(), "id", "name", "birthday", "sex", "room"
    ) == to_multiset(expected.students.values())


def final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_metric(df, operator, metric):
    """Yield `metric` for each matching operator in the executed plan. `df` must already have been collected."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith(operator):
            yield node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that `result_df` has the columns and rows that DuckDB returns for `sql` over `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert _rounded_multiset(collect_tuples(result_df)) == _rounded_multiset(
            expected.fetchall()
        )


def _rounded_multiset(rows):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
