"""Reading input tables from a folder, and path-based tables that append by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def create_empty(spark: SparkSession, path: str, schema: str) -> None:
    """Create a table with no rows and the given columns, in that order."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def append_by_name(df: DataFrame, path: str) -> None:
    """Append rows to an existing table, each value going to the column of the same
    name whatever the column order of `df`; a missing or extra column is an error."""
    target = df.sparkSession.read.parquet(path).schema
    missing = set(target.fieldNames()) ^ set(df.columns)
    if missing:
        raise ValueError(f"columns do not match the table: {sorted(missing)}")
    df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields]).write.mode("append").parquet(path)
