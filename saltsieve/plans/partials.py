"""Second-stage aggregation of the partial aggregates sent by remote collectors.

A partial's platform is the part of its salted key before the first ``@``. All totals deduplicate
resent partials, skip those without a key, and treat null as a regular value in user lists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from saltsieve.functions.lines import format_accumulator_line
from saltsieve.jobs.regrouping import REGROUPED_SCHEMA, start_regrouping
from saltsieve.jobs.upserts import partial_totals_table, start_partial_upsert
from saltsieve.operators import partials
from saltsieve.plans.runs import split_into_batches, run_job
from saltsieve.sinks.tables import overwrite_table
from saltsieve.sinks.text import write_lines
from saltsieve.sources.tables import get_input_table, read_output, read_table
from saltsieve.storage.scratch import make_scratch_path


def regroup_partials_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the partials into ten outputs by window end, stripping the salt without merging."""
    run = run_job(spark, start_regrouping, get_input_table(data_dir, "view_partials"))
    return read_output(spark, run.output, REGROUPED_SCHEMA)


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partials per platform and window by summing counts and unioning user sets."""
    return partials.merge_accumulators(read_table(spark, data_dir, "view_partials"))


def upsert_partials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch of partials into a window totals table and return its final state."""
    table = get_input_table(data_dir, "view_partials")
    run = run_job(spark, start_partial_upsert, split_into_batches(spark, table))
    return partial_totals_table(run.output).read(spark)


def all_platform_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-platform totals and the top platform by views for each window end."""
    return partials.aggregate_across_platforms(
        read_table(spark, data_dir, "view_partials")
    )


def rollup_partials(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write exact minute, hour and day totals per platform to a table partitioned by grain."""
    rollup = partials.roll_up(read_table(spark, data_dir, "view_partials"))
    return overwrite_table(
        rollup, output or make_scratch_path(spark, "rollup"), ["grain"]
    )


def validate_partials(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid partials and return one row per partial and violated rule."""
    invalid_partials = partials.find_invalid_partials(
        read_table(spark, data_dir, "view_partials")
    )
    stored = overwrite_table(
        invalid_partials, output or make_scratch_path(spark, "quarantine")
    )
    return stored.select("partial_id", explode("broken_rules").alias("rule_name"))


def print_partial_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    single_writer: bool = False
) -> DataFrame:
    """Write and return one text line per partial; ``single_writer`` writes a single file."""
    lines = read_table(spark, data_dir, "view_partials").select(
        "partial_id", format_accumulator_line()
    )
    output = output or make_scratch_path(spark, "lines")
    write_lines(lines.select("line"), output, single_writer=single_writer)
    return lines
