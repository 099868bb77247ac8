"""Read input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from boardwright.functions.keys import parse_key
from boardwright.functions.reports import MAIN_BRANCH
from boardwright.sources.folder import Folder
from boardwright.sources.schemas import LINE_KEYS, SCHEMAS

# A source is a folder of ``TABLE.parquet`` files or directories,
# ``catalog:DATABASE``, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]

CATALOG_PREFIX = "catalog:"


def is_folder(source: Source) -> bool:
    """Return whether ``source`` is the path to a folder of Parquet tables."""
    return isinstance(source, str) and not source.startswith(CATALOG_PREFIX)


def read_raw_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table with its stored schema."""
    if is_folder(source):
        return spark.read.parquet(f"{source}/{table}.parquet")
    if isinstance(source, str):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    return source[table]


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table and enforce its declared schema.

    Order line keys stored as strings are parsed, and a non-numeric key fails the job.
    """
    declared_schema = SCHEMAS[table]
    if is_folder(source):
        read_schema = declared_schema
        if table == "order_details":
            stored_schema = read_raw_table(spark, source, table).schema
            read_schema = StructType(
                [
                    stored_schema[f.name] if f.name in LINE_KEYS else f
                    for f in declared_schema
                ]
            )
        df = spark.read.schema(read_schema).parquet(f"{source}/{table}.parquet")
    else:
        df = read_raw_table(spark, source, table).select(declared_schema.names)
    return cast_columns(df, {field.name: field.dataType for field in declared_schema})


def read_optional_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table as stored, or return an empty DataFrame with its declared schema if missing."""
    if is_folder(source):
        table_exists = Folder(spark, source).exists(f"{table}.parquet")
    elif isinstance(source, str):
        table_exists = spark.catalog.tableExists(
            f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        )
    else:
        table_exists = table in source
    return (
        read_raw_table(spark, source, table)
        if table_exists
        else create_empty_df(spark, SCHEMAS[table])
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def scan_registry(spark: SparkSession, source: Source) -> DataFrame:
    """Read the registry of published reports."""
    return read_table(spark, source, "report_registry")


def read_branch(
    spark: SparkSession, source: Source, branch: str = MAIN_BRANCH
) -> DataFrame:
    """Read the repository files on ``branch``."""
    return read_table(spark, source, "report_files").where(F.col("branch") == branch)


def cast_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns that differ from ``target_types``. Keys are rounded, never silently nulled."""
    current_schema = df.schema
    casts = {
        name: _cast(F.col(name), current_schema[name].dataType, target_type)
        for name, target_type in target_types.items()
        if current_schema[name].dataType != target_type
    }
    return df.withColumns(casts) if casts else df


def _cast(column: Column, source_type: DataType, target_type: DataType) -> Column:
    if target_type != LongType():
        return column.cast(target_type)
    if source_type == StringType():
        return parse_key(column)
    return column.cast("decimal(38,0)").cast(target_type)
