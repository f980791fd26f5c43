"""Hot key detection and skew mitigation for page view traffic.

The reports group missing platforms under ``null`` and count a null user ID as one user.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from saltsieve.jobs.archive import describe_archive_files, write_balanced_archive
from saltsieve.jobs.heavy_keys import heavy_keys_table, start_heavy_key_watch
from saltsieve.operators import skew
from saltsieve.plans.runs import run_job
from saltsieve.sinks.tables import overwrite_table
from saltsieve.sources.tables import get_input_table, read_table
from saltsieve.storage.scratch import broadcast_if_small, make_scratch_path

# By default, rows per file in the balanced archive are capped at the view count divided by this.
_TARGET_FILE_COUNT = 100


def salt_platform_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived view one of 20 uniformly distributed salts and a salted platform key."""
    salted_df = skew.salt_views(read_table(spark, data_dir, "page_views"))
    return salted_df.select("view_id", "user_id", "salt", "salted_key")


def platform_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each platform's view count, user count, share of views and peak ten-second window."""
    return skew.compute_platform_load(read_table(spark, data_dir, "page_views"))


def hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with so many views on a platform that salting by user cannot remove the skew."""
    return skew.find_heavy_users(read_table(spark, data_dir, "page_views"))


def salting_gain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hottest key's load with 1 and 20 salts, salting by user and by view."""
    return skew.compare_salting(read_table(spark, data_dir, "page_views"))


def salt_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many user salts each platform needs to keep every bucket within 5% of all views."""
    return skew.search_salt_counts(read_table(spark, data_dir, "page_views"))


def adaptive_salt_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a plan of salt counts per hour and platform, and use it to count views and users."""
    views = read_table(spark, data_dir, "page_views")
    output = output or make_scratch_path(spark, "salt-plan")
    salt_plan = overwrite_table(skew.plan_salts(views), output)
    return skew.count_with_salt_plan(views, broadcast_if_small(salt_plan, output))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the view log through a sketch and return heavy hitters with at least 0.5% of views."""
    run = run_job(
        spark, start_heavy_key_watch, get_input_table(data_dir, "view_messages")
    )
    return heavy_keys_table(run.output).read(spark)


def balanced_archive_write(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Rewrite the archive as evenly sized files and return file statistics per day and platform."""
    views = get_input_table(data_dir, "page_views")
    output = output or make_scratch_path(spark, "archive")
    rows_per_file = rows_per_file or max(
        1, math.ceil(views.read(spark).count() / _TARGET_FILE_COUNT)
    )
    write_balanced_archive(spark, views, output, rows_per_file=rows_per_file)
    return describe_archive_files(spark, output)
