"""Intermediate results on shared storage, accessible to all executors and safe from executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from saltsieve.functions.keys import isin_integers
from saltsieve.session import is_local
from saltsieve.storage import files

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

# Maximum on-disk size of a table to broadcast.
BROADCAST_LIMIT_BYTES = 8 << 20

_MAX_IN_LIST_SIZE = 1_000


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="saltsieve-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return files.make_unique_path(get_scratch_root(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new table in the scratch directory and read it back."""
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame, path: str) -> DataFrame:
    """Add a broadcast hint if the table stored at ``path`` is within the size limit.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    can_broadcast = files.size_in_bytes(df.sparkSession, path) <= BROADCAST_LIMIT_BYTES
    return broadcast(df) if can_broadcast else df


def get_or_create_lookup(rows: DataFrame, path: str) -> DataFrame:
    """Load the lookup table at ``path`` for a join, creating it from ``rows`` if it is missing."""
    spark = rows.sparkSession
    if not files.exists(spark, path):
        staging_path = files.make_staging_path(path)
        rows.write.parquet(staging_path)
        files.rename(spark, staging_path, path)
    return broadcast_if_small(spark.read.schema(rows.schema).parquet(path), path)


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it if small, to avoid shuffling the other side."""
    return get_or_create_lookup(rows, make_scratch_path(rows.sparkSession, "lookup"))


@contextmanager
def temporary_lookup(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``prepare_lookup``, but delete the table on exit. Use for steps that run repeatedly."""
    spark = rows.sparkSession
    with files.temporary_folder(spark, get_scratch_root(spark), "lookup") as temp_dir:
        yield get_or_create_lookup(rows, f"{temp_dir}/rows")


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit."""
    spark = rows.sparkSession
    with files.temporary_folder(spark, get_scratch_root(spark), "rows") as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows matching the integer keys in the single column of ``keys_df``.

    Small key sets use an IN predicate so the scan can skip files. Larger ones use a semi join.
    """
    (key_col,) = keys_df.columns
    key_rows = keys_df.distinct().take(_MAX_IN_LIST_SIZE + 1)
    if len(key_rows) <= _MAX_IN_LIST_SIZE:
        return df.filter(isin_integers(key_col, (key for (key,) in key_rows)))
    return df.join(keys_df.distinct(), key_col, "left_semi")


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
