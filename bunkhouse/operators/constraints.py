"""Column and key constraints implemented as set-based operations, since Parquet tables do not enforce them."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bunkhouse.schema import TableSpec


def project_to_schema(
    df: DataFrame, schema: StructType, *extra_exprs: str
) -> DataFrame:
    """Select and cast the `schema` columns by exact name, followed by `extra_exprs`. Missing columns are null."""
    existing_cols = set(df.columns)
    cast_exprs = (
        f"CAST({f'`{field.name}`' if field.name in existing_cols else 'NULL'} AS {field.dataType.simpleString()}) "
        f"AS `{field.name}`"
        for field in schema
    )
    return df.selectExpr(*cast_exprs, *extra_exprs)


def build_field_conversions(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Return a conversion expression for each string field and each field whose type differs from `spec`."""
    source_types = dict(df.dtypes)
    return {
        field.name: field.convert(F.col(field.name).cast("string"))
        for field in spec.fields
        if field.type == "string" or source_types[field.name] != field.type
    }


def build_bad_value_checks(conversions: dict[str, Column]) -> dict[str, Column]:
    """Return a predicate per field from `build_field_conversions` that flags non-null values that fail conversion."""
    return {
        name: F.isnotnull(name) & F.isnull(converted)
        for name, converted in conversions.items()
    }


def has_bad_value(df: DataFrame, spec: TableSpec) -> Column:
    """Return a predicate that is true if any field holds an invalid value."""
    return reduce(
        or_, build_bad_value_checks(build_field_conversions(df, spec)).values()
    )


def has_null_field(spec: TableSpec) -> Column:
    """Return a predicate that is true if any required field is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in spec.field_names))


def coerce(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert fields to their storage format. Invalid fields become null and are listed in `bad_fields`."""
    conversions = build_field_conversions(df, spec)
    bad_field_names = (
        F.when(is_bad, name)
        for name, is_bad in build_bad_value_checks(conversions).items()
    )
    return df.withColumns(
        {**conversions, "bad_fields": F.concat_ws(",", *bad_field_names)}
    )


def drop_incomplete_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop records with a null in any required field."""
    return df.where(~has_null_field(spec))


def drop_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str = "id"
) -> DataFrame:
    """Drop child records whose foreign key has no matching parent."""
    parent_keys = parents.select(F.col(parent_key).alias(foreign_key))
    return children.join(parent_keys, foreign_key, "left_semi").select(
        *children.columns
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_col: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the first record per key, ordered by `order_col`, along with any extra `aggregates`.

    With partial aggregation each task shuffles one record per key, so skewed keys add no extra cost.
    """
    value_cols = [name for name in df.columns if name not in key]
    first_records = df.groupBy(*key).agg(
        F.min_by(F.struct(*value_cols), order_col).alias("_first"), *aggregates
    )
    original_cols = (name if name in key else f"_first.{name}" for name in df.columns)
    return first_records.select(*original_cols, *first_records.columns[len(key) + 1 :])
