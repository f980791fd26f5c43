"""Text sink: UTF-8 files with one row per line."""

from pyspark.sql import DataFrame

from saltsieve.sinks.tables import overwrite_folder


def repartition_for_write(lines: DataFrame, single_writer: bool) -> DataFrame:
    """Repartition to one partition if ``single_writer`` is set; otherwise return ``lines`` as is.

    Unlike ``coalesce``, the shuffle preserves the parallelism of upstream stages.
    """
    return lines.repartition(1) if single_writer else lines


def write_lines(lines: DataFrame, path: str, *, single_writer: bool = False) -> None:
    """Overwrite ``path`` with the single column of ``lines`` as text, optionally in one file."""
    overwrite_folder(repartition_for_write(lines, single_writer), path, "text")
