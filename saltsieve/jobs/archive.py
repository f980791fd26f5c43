"""Batch jobs for the page-view archive. Output tables are partitioned by ``view_date`` (UTC).

Each run overwrites only the date partitions that it computes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    timestamp_millis,
    xxhash64,
)

from saltsieve.functions.keys import NUM_SALTS
from saltsieve.functions.periods import DAY_MS, WINDOW_MS, utc_date
from saltsieve.operators.windows import compute_window_totals
from saltsieve.sinks.tables import overwrite_partitions
from saltsieve.sources.tables import Table
from saltsieve.storage.scratch import temporary_lookup

_FILE_KEY = ["view_date", "platform"]
_SHARDS_PER_FILE = 32


def backfill_window_totals(
    spark: SparkSession,
    views: Table,
    output: str,
    *,
    window_ms: int = WINDOW_MS,
    salts: int = NUM_SALTS,
) -> None:
    """Recompute window totals for every date in an archive, including the final window."""
    if window_ms < 1 or DAY_MS % window_ms:
        raise ValueError(
            f"windows of {window_ms} ms do not divide the days that are replaced"
        )
    totals = compute_window_totals(views.read(spark), window_ms=window_ms, salts=salts)
    view_date = utc_date(timestamp_millis("window_start"))
    overwrite_partitions(
        totals.withColumn("view_date", view_date), output, ["view_date"]
    )


def write_balanced_archive(
    spark: SparkSession, views: Table, output: str, *, rows_per_file: int
) -> None:
    """Write views to the fewest files per date and platform, subject to a per-file row limit.

    Each file is written by its own task, so a hot platform is written in parallel while a rare one
    still gets a single file. Platforms are free text and are never used as directory names;
    readers use file statistics to skip other platforms' files.
    """
    if rows_per_file < 1:
        raise ValueError(f"a file must hold at least one row, got {rows_per_file}")
    dated_views = views.read(spark).withColumn("view_date", utc_date("arrived_at"))
    with temporary_lookup(_plan_files(dated_views, rows_per_file)) as file_plan:
        file_count = file_plan.select(F.sum("files")).first()[0] or 1
        sharded_views = dated_views.join(
            file_plan, struct(*_FILE_KEY) == file_plan.group
        ).withColumn("shard", _shard_id())
        with temporary_lookup(_compute_shard_ranges(sharded_views)) as shard_ranges:
            assigned_views = _assign_files(
                sharded_views.join(shard_ranges, "shard"), rows_per_file
            )
            repartitioned_views = assigned_views.repartitionById(file_count, "file_no")
            overwrite_partitions(
                repartitioned_views.select(dated_views.columns), output, ["view_date"]
            )


def describe_archive_files(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return an archive's row count, file count and maximum rows per file by date and platform."""
    return (
        spark.read.schema("view_date date, platform string")
        .parquet(archive_path)
        .groupBy(*_FILE_KEY, "_metadata.file_path")
        .count()
        .groupBy(*_FILE_KEY)
        .agg(
            F.sum("count").alias("view_count"),
            count("*").alias("file_count"),
            F.max("count").alias("largest_file_rows"),
        )
    )


def _plan_files(dated_views: DataFrame, rows_per_file: int) -> DataFrame:
    """Compute the file count (``files``) and start index (``first_file``) per date and platform."""
    file_count = expr(f"(count(*) + {rows_per_file - 1}) div {rows_per_file}").alias(
        "files"
    )
    # There is at most one row per output file, so an unpartitioned window is safe.
    first_file = F.sum("files").over(Window.orderBy(*_FILE_KEY)) - col("files")
    return (
        dated_views.groupBy(*_FILE_KEY)
        .agg(file_count)
        .select(
            struct(*_FILE_KEY).alias("group"), "files", first_file.alias("first_file")
        )
    )


def _shard_id() -> Column:
    """Hash the rows of each date and platform into shards that are much smaller than a file."""
    shard_offset = pmod(xxhash64("view_id"), col("files") * _SHARDS_PER_FILE)
    return col("first_file") * _SHARDS_PER_FILE + shard_offset


def _compute_shard_ranges(sharded_views: DataFrame) -> DataFrame:
    """Compute each shard's first and last row number within its date and platform."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("first_file").orderBy("shard")
    )
    return (
        sharded_views.groupBy("first_file", "shard")
        .count()
        .select(
            "shard",
            (cumulative_count - col("count")).alias("first_row"),
            (cumulative_count - 1).alias("last_row"),
        )
    )


def _assign_files(views: DataFrame, rows_per_file: int) -> DataFrame:
    """Add each row's ``file_no``. Only the few shards that cross a file boundary need sorting."""

    def get_file_no(row_no: Column) -> Column:
        file_offset = call_function("div", row_no, lit(rows_per_file))
        return (col("first_file") + file_offset).cast("int")

    first_row = col("first_row")
    spans_files = get_file_no(first_row) != get_file_no(col("last_row"))
    row_no = (
        first_row
        + row_number().over(Window.partitionBy("shard").orderBy("view_id"))
        - 1
    )
    single_file_rows = views.filter(~spans_files).withColumn(
        "file_no", get_file_no(first_row)
    )
    return single_file_rows.unionByName(
        views.filter(spans_files).withColumn("file_no", get_file_no(row_no))
    )
