"""A table in buckets of its key, of which a merge rewrites only those it touches.

Every version of a bucket lies in a folder of its own, written by one merge. The manifest
says for each version of the table which folder holds which bucket; appending to it is the
commit. So a merge that stops half-way changes nothing for readers, and the next attempt
writes to new folders. Older versions of a bucket stay readable for searches under way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

BUCKET = "_bucket"


class BucketTable:
    def __init__(self, spark: SparkSession, root: str, key: str, schema: str | StructType, buckets: int = 32):
        """buckets is fixed once the table has rows; it bounds what one merge of few keys rewrites."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _newest(self) -> tuple[int, dict[int, str]]:
        """(version, bucket -> folder); version -1 if nothing was committed."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_manifest")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return -1, {}
        row = self.spark.read.parquet(f"{self.root}/_manifest").agg(F.max_by(F.struct("version", "folders"), "version").alias("row")).first()
        return (row.row.version, dict(row.row.folders)) if row.row else (-1, {})

    def version(self) -> int:
        return self._newest()[0]

    def _read(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}/{BUCKET}={b}" for b, f in folders.items()])

    def read(self) -> DataFrame:
        """All rows of the newest version."""
        return self._read(self._newest()[1])

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return sorted(r[BUCKET] for r in rows.select(BUCKET).distinct().collect())

    def merge(self, incoming: DataFrame, version: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Commit `version`: the buckets of incoming's keys become combine(their rows, incoming).

        A version that is not newer than the table's was merged before and changes nothing.
        Both frames have their rows' bucket in the column BUCKET. If combine keeps it, its
        rows must already lie together by bucket; else they are shuffled here.
        Returns the buckets rewritten.
        """
        newest, folders = self._newest()
        if version <= newest:
            return []
        incoming = incoming.withColumn(BUCKET, self._bucket())
        # The first rows are not read twice: their buckets are known once they are written.
        touched = self._buckets_of(incoming) if folders else list(range(self.buckets))
        if touched:
            current = self._read({b: folders[b] for b in touched if b in folders}).withColumn(BUCKET, self._bucket())
            folder = f"data/{version:012d}-{uuid.uuid4().hex[:8]}"
            merged = combine(current, incoming)
            if BUCKET not in merged.columns or not folders:
                merged = merged.withColumn(BUCKET, self._bucket()).repartition(BUCKET)
            merged.select(*self.schema.fieldNames(), BUCKET).write.partitionBy(BUCKET).parquet(f"{self.root}/{folder}")
            if not folders:
                kept = self.spark.read.schema(StructType([*self.schema.fields]).add(BUCKET, IntegerType())).parquet(f"{self.root}/{folder}")
                touched = self._buckets_of(kept)
            folders |= dict.fromkeys(touched, folder)
        self.spark.createDataFrame([(version, folders)], "version long, folders map<int,string>").coalesce(1).write.mode(
            "append").parquet(f"{self.root}/_manifest")
        return touched
