"""JSON Lines export of search results: one object per title, nulls written out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def json_line(columns: list[str]):
    """A JSON object with exactly these keys, in this order, nulls kept as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def write_json_lines(df: DataFrame, columns: list[str], folder: str, order_col: str | None = None) -> str:
    """Write one JSON object per row as text lines, in `order_col` order when given."""
    out = df.orderBy(order_col) if order_col else df
    out.select(json_line(columns).alias("value")).write.mode("errorifexists").text(folder)
    return folder


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).select(F.col("value").alias("line"))
