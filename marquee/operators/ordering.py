"""Gap-free positions in a global order without funnelling rows through one task.

A window with no partition (`row_number().over(Window.orderBy(...))`) moves every
row into a single task. Instead the rows are range-partitioned and sorted, the
sorted partitions are checkpointed so that a recomputed task sees exactly the same
partition boundaries, each partition's row count gives its offset, and a row's
position is its offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpointed

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition index above bit 33


def with_ordinal(df: DataFrame, order: list[Column], out_col: str,
                 num_partitions: int | None = None, dtype: str = "bigint") -> DataFrame:
    """df with out_col = 1, 2, 3, ... following `order`, which must be a total order.

    Only the per-partition row counts (one row per partition) are combined in one
    place, and they are broadcast back; their size is bounded by the partition count.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Reliable checkpoint in the shared folder: fixes partition contents and order
    # before the counting job and the numbering job both read them.
    ranged = checkpointed(ranged)
    pid = F.spark_partition_id()
    tagged = ranged.withColumn("_part", pid).withColumn(
        "_local", F.monotonically_increasing_id() - pid.cast("long") * F.lit(_PARTITION_SHIFT))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        out_col, (F.col("_offset") + F.col("_local") + 1).cast(dtype))
    return out.drop("_part", "_local", "_offset")
