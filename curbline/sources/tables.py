"""Read and write plain Parquet tables that any Parquet reader can query.

Tables written here are always rebuilt from their sources, never from their own contents, so an interrupted write is
repaired by rerunning it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from curbline.sources import schemas
from curbline.sources.filesystem import SharedPath

TABLE_SCHEMAS = {
    "incidents": schemas.INCIDENTS,
    "incident_updates": schemas.INCIDENT_UPDATES,
    "incident_csv": schemas.CSV_RECORDS,
    "arrests": schemas.ARRESTS,
    "streets": schemas.STREETS,
    "street_edits": schemas.STREET_EDITS,
    "communities": schemas.COMMUNITIES,
    "beats": schemas.BEATS,
}


class SourceError(ValueError):
    """Raised when a source is missing or lacks data that a job requires."""


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    candidates = (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}")
    return next((path for path in candidates if SharedPath(spark, path).exists()), None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from `data_dir`, stored either as `<name>.parquet` or as a `<name>` folder written by a loader.

    Raises `SourceError` if the table is missing or lacks a declared column.
    """
    schema = TABLE_SCHEMAS[name]
    if not (path := find_table_path(spark, data_dir, name)):
        raise SourceError(f"{data_dir} has no table {name}")
    df = spark.read.schema(schema).parquet(path)
    if files := df._jdf.inputFiles():
        first_file = unquote(files[0])
        file_columns = {
            column.lower() for column in SharedPath(spark, first_file).parquet_columns()
        }
        if missing := [
            column
            for column in schema.names
            if column not in file_columns and f"/{column}=" not in first_file
        ]:
            raise SourceError(f"{path} lacks the columns {', '.join(missing)}")
    # An empty partitioned table has no data files, only a _SUCCESS marker.
    elif not SharedPath(spark, f"{path}/_SUCCESS").exists():
        raise SourceError(f"{path} holds no Parquet files")
    return (
        df.where("status = 'loaded'").select(schema.names)
        if "status" in df.columns
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def read_stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by this module, restoring partition columns to their position in `schema`."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in schema.names))
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return read_stored_table(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=list(partition_by))


def overwrite_year_partitions(df: DataFrame, path: str, years: Collection[int]) -> None:
    """Overwrite only the given `year` partitions with the matching rows of `df`, emptying any that have no rows."""
    observation = Observation()
    filtered_df = df.where(col("year").isin(*years)).observe(
        observation, collect_set("year").alias("years")
    )
    overwrite_partitions(filtered_df, path, ["year"])
    for year in set(years) - set(observation.get["years"]):
        write_table(
            create_empty_table(df.sparkSession, df.drop("year").schema),
            f"{path}/year={year}",
        )
