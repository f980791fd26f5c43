"""Spark session setup and task and batch sizing. The library works with any session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"

# Session config for the bytes of stored input per micro-batch.
BATCH_BYTES_CONF_KEY = "spark.saltsieve.batchBytes"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
}

_BYTES_PER_TASK = 256 << 20
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 10_000_000


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    conf = SparkConf().setAppName("saltsieve")
    conf.setAll(
        [(key, str(value)) for key, value in (_DEFAULTS | (settings or {})).items()]
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    # Streams cannot coalesce small shuffle partitions, so the default of 200 is very slow locally.
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF_KEY, core_count(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large shuffle."""
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY)), core_count(spark))


def get_task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count for ``row_count`` rows that avoids tiny or oversized partitions."""
    usable_cores = min(core_count(spark), row_count // _MIN_ROWS_PER_TASK)
    return max(1, usable_cores, row_count // _MAX_ROWS_PER_TASK)


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the default bytes of stored input per micro-batch, which a table may override."""
    return int(
        spark.conf.get(
            BATCH_BYTES_CONF_KEY, str(_BYTES_PER_TASK * get_shuffle_task_count(spark))
        )
    )
