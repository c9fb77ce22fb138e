"""Delivered CSV catalogue files: landing them as files and reading them by header.

Each file names its columns in its own header, in any order, possibly with extra
columns. Spark's CSV reader binds fields by position, so files are read with a
fixed-width all-text schema and each file's first record (its header) is used to
bind fields by name. Quoting follows RFC 4180 (doubled quotes, newlines inside
quotes); blank lines are skipped; short records are padded with nulls. A record with
more fields than its header is an error: the reader flags it, and loaders refuse to
write anything when a flag is raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpointed
from marquee.spec import TITLE_CATALOG, CatalogSpec

HEADER_ALIASES = {"cast": "cast_list"}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BAD = "_record"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


class CsvShapeError(ValueError):
    """A record has more fields than its file's header."""


def csv_read_options() -> dict:
    return {
        "header": "false",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _BAD,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def field_schema(max_columns: int, extra: str = "") -> str:
    cols = ", ".join(f"_c{i} string" for i in range(max_columns))
    return f"{cols}, {_BAD} string" + (f", {extra}" if extra else "")


def list_in_shares(spark: SparkSession) -> None:
    """From now on this session lists folders with one task per core, not one per folder.

    Every delivered file has a folder of its own, so starting a task for each takes
    longer than the listing. The setting stays, as a stream lists its folder again and
    again while it runs.
    """
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))


def land_files(files: DataFrame, folder: str, name_col: str = "file_name",
               body_col: str = "body") -> str:
    """Write each body as a delivered file, one folder per file name.

    The file name becomes a partition value of the folder, so reading the folder
    gives every record its file name back.
    """
    (files.select(F.col(name_col).alias("file_name"), F.col(body_col).alias("value"))
     .repartition(F.col("file_name"))
     .write.mode("errorifexists").partitionBy("file_name").text(folder))
    return folder


def field_count(record: Column) -> Column:
    """Fields in a raw record: one more than its commas outside quoted sections."""
    unquoted = F.regexp_replace(record, _QUOTED, "")
    return F.length(F.regexp_replace(unquoted, "[^,]", "")) + 1


def _renamer(raw: str, alias: str):
    def rename(x: Column) -> Column:
        return F.when(x == raw, F.lit(alias)).otherwise(x)
    return rename


def bind_by_header(scan: DataFrame, file_col: str, target_columns, max_columns: int,
                   aliases: dict | None = None) -> DataFrame:
    """Records bound to target_columns by each file's header names.

    `scan` holds _c0.._c{max-1}, the raw-record column and file_col, straight from the
    CSV reader so that each file's records are in file order. The result has the
    target columns (empty fields null), source_file and `_overlong`.
    """
    aliases = HEADER_ALIASES if aliases is None else aliases
    fields = F.array(*[F.col(f"_c{i}") for i in range(max_columns)])
    # A well-formed record has exactly max_columns fields; any other is counted from
    # its raw text (never fewer than the fields it filled).
    filled = F.size(F.filter(fields, lambda x: x.isNotNull()))
    n_fields = F.when(F.col(_BAD).isNull(), F.lit(max_columns)).otherwise(
        F.greatest(field_count(F.col(_BAD)), filled))
    # Numbered once and written: a second scan could split the files among tasks in
    # another way and number the records differently.
    rec = checkpointed(scan.select(F.col(file_col).alias("source_file"), fields.alias("_fields"),
                                   n_fields.alias("_n"), F.monotonically_increasing_id().alias("_rec")))
    # A file's header is its first record; headers are one row per file.
    heads = rec.groupBy("source_file").agg(
        F.min_by(F.struct("_fields", "_n"), "_rec").alias("_h"), F.min("_rec").alias("_head_rec"))
    names = F.col("_h._fields")
    for raw, alias in aliases.items():
        names = F.transform(names, _renamer(raw, alias))
    heads = heads.select("source_file", "_head_rec", names.alias("_names"),
                         F.col("_h._n").alias("_width"))
    body = rec.join(heads, "source_file").where(F.col("_rec") != F.col("_head_rec"))
    cols = []
    for c in target_columns:
        pos = F.array_position(F.col("_names"), c)
        cols.append(F.nullif(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int"))), F.lit(""))
                    .alias(c))
    too_wide = F.col("_width") > max_columns
    return body.select(*cols, "source_file",
                       ((F.col("_n") > F.col("_width")) | too_wide).alias("_overlong"))


def widest_record(spark: SparkSession, files: list[str]) -> int:
    """The most fields that any record of the files or folders has."""
    scan = spark.read.schema(field_schema(1)).options(**csv_read_options()).csv(files)
    fields = F.greatest(F.when(F.col("_c0").isNotNull(), 1), field_count(F.col(_BAD)))
    return scan.agg(F.max(fields)).first()[0] or 1


def read_csv_folder(spark: SparkSession, folder: str, spec: CatalogSpec = TITLE_CATALOG,
                    files: list[str] | None = None) -> DataFrame:
    """Raw text rows of every landed file under `folder` (see `land_files`), or of those given."""
    files = files or [folder]
    list_in_shares(spark)
    max_columns = widest_record(spark, files)
    scan = (spark.read.schema(field_schema(max_columns, "file_name string"))
            .options(**csv_read_options(), basePath=folder).csv(files))
    return bind_by_header(scan, "file_name", spec.raw_columns, max_columns)


def require_well_formed(rows: DataFrame, named: int = 20) -> DataFrame:
    """rows, or an error if a record is longer than its file's header.

    The error names up to `named` such files and says how many more there are.
    """
    bad = rows.where("_overlong").select("source_file").distinct()
    first = sorted(r.source_file for r in bad.orderBy("source_file").limit(named).collect())
    if first:
        more = bad.count() - len(first)
        raise CsvShapeError(f"records with more fields than their header in: {', '.join(first)}"
                            + (f" and {more} more files" if more else ""))
    return rows.drop("_overlong")
