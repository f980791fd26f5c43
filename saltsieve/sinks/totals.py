"""The counting job's window totals table, including later corrections."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    nvl2,
    unix_micros,
    when,
    zeroifnull,
)

from saltsieve.functions.user_sets import to_sorted_set
from saltsieve.operators.dedup import keep_first
from saltsieve.operators.partials import TOTAL_KEY
from saltsieve.operators.windows import USER_COUNT_TOTALS_SCHEMA
from saltsieve.sources.tables import create_empty_df, read_output
from saltsieve.storage import files

_TOTALS_SCHEMA = f"{USER_COUNT_TOTALS_SCHEMA}, user_ids array<string>"
_MESSAGE_IDS_SCHEMA = "partition_id bigint, msg_offset bigint"


@dataclass(frozen=True)
class TotalsTable:
    """The counting job's output at ``path``, with two kinds of correction in subdirectories.

    A *restored* total replaces the stored one, and a *repair* is added to it. Corrections are
    merged on read, so they can be written in any order while the counting job is running.
    """

    path: str

    @property
    def restored_path(self) -> str:
        """Path where restored totals are appended, with ``unread_count`` and ``restored_at``."""
        return f"{self.path}/_changes/restored"

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one total per window and platform, with ``unread_count`` and ``repaired_count``.

        ``user_count`` is null for a repaired total that was stored without ``user_ids``.
        """
        key_cols = list(TOTAL_KEY)
        stored_totals = read_output(spark, self.path, _TOTALS_SCHEMA).withColumn(
            "unread_count", lit(0)
        )
        restored_totals = self.restored(spark)
        totals = stored_totals.join(restored_totals, key_cols, "left_anti").unionByName(
            restored_totals
        )
        repairs = (
            self._of_repairs(spark, "totals", _TOTALS_SCHEMA)
            .groupBy(key_cols)
            .agg(
                F.sum("view_count").alias("repaired_count"),
                flatten(collect_list("user_ids")).alias("repaired_users"),
            )
        )
        view_count, repaired_count = (
            zeroifnull(name) for name in ("view_count", "repaired_count")
        )
        existing_users = when(view_count > 0, col("user_ids")).otherwise(array())
        merged_users = to_sorted_set(concat(existing_users, "repaired_users"))
        return totals.join(repairs, key_cols, "full").select(
            *key_cols,
            (view_count + repaired_count).alias("view_count"),
            nvl2("repaired_count", array_size(merged_users), "user_count").alias(
                "user_count"
            ),
            nvl2("repaired_count", merged_users, "user_ids").alias("user_ids"),
            zeroifnull("unread_count").alias("unread_count"),
            repaired_count.alias("repaired_count"),
        )

    def restored(self, spark: SparkSession) -> DataFrame:
        """Return the latest restored total for each window and platform that has one."""
        schema = f"{_TOTALS_SCHEMA}, unread_count bigint, restored_at timestamp"
        df = read_output(spark, self.restored_path, schema)
        with_age_df = df.withColumn("_age", -unix_micros("restored_at"))
        return keep_first(with_age_df, TOTAL_KEY, ["_age"]).drop("_age", "restored_at")

    def repaired_messages(self, spark: SparkSession) -> DataFrame:
        """Return the IDs of quarantined messages whose repairs have already been applied."""
        return self._of_repairs(spark, "messages", _MESSAGE_IDS_SCHEMA)

    def next_replay(self, spark: SparkSession) -> int:
        """Return the next replay ID. Call this before reading which repairs have been applied."""
        return len(files.list_names(spark, self._replays))

    def add_repairs(
        self, replay_id: int, totals: DataFrame, message_ids: DataFrame
    ) -> None:
        """Atomically commit the totals of repaired views and their message IDs.

        If two replays run concurrently, the first to commit succeeds and the other fails.
        """
        spark = totals.sparkSession
        with files.temporary_folder(spark, self._replays, "_draft") as staging_dir:
            totals.write.parquet(f"{staging_dir}/replay/totals")
            message_ids.write.parquet(f"{staging_dir}/replay/messages")
            files.rename(
                spark, f"{staging_dir}/replay", f"{self._replays}/{replay_id:08d}"
            )

    @property
    def _replays(self) -> str:
        return f"{self.path}/_changes/repairs"

    def _of_repairs(self, spark: SparkSession, subdir: str, schema: str) -> DataFrame:
        replay_ids = files.list_names(spark, self._replays)
        paths = [f"{self._replays}/{replay_id}/{subdir}" for replay_id in replay_ids]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )
