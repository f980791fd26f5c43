"""Event time versus arrival time: watermarks, late views and arrival delays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    nullif,
    percentile_approx,
    pmod,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

from saltsieve.functions.keys import platform_key
from saltsieve.functions.periods import (
    SECOND_MS,
    WINDOW_MS,
    floor_to,
    period_end,
    period_start,
)
from saltsieve.operators.ordering import with_preceding_max

# A partition that has been idle this long no longer holds back the watermark.
IDLE_TIMEOUT_MS = SECOND_MS

# Allowed lateness thresholds to compare, in seconds.
ALLOWED_LATENESS_SECONDS = (0, 1, 10, 60, 600, 3_600)

DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def find_late_views(views: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Return late views with their event-time ``window_end`` and ``late_by_ms``.

    The watermark has no allowed lateness: it is the maximum ``viewed_at`` among views that arrived
    strictly earlier. A view is late once the watermark has reached the end of its window. Views
    with a null event time are never late and do not advance the watermark.
    """
    return _with_lateness(views, window_ms).filter("late_by_ms >= 0")


def count_late_views_by_allowed_lateness(
    views: DataFrame,
    thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Count total and late views per platform for each allowed lateness threshold, in seconds."""

    def count_late(seconds: int) -> Column:
        late_count = count_if(col("late_by_ms") >= seconds * SECOND_MS)
        return struct(
            lit(seconds).alias("allowance_seconds"), late_count.alias("late_count")
        )

    return (
        _with_lateness(views, window_ms)
        .groupBy(platform_key())
        .agg(
            count("*").alias("view_count"),
            array(*map(count_late, thresholds)).alias("outcomes"),
        )
        .select("platform", "view_count", inline("outcomes"))
    )


def get_window_open_times(views: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Return the first arrival time, ``opened_at``, for each event-time ``window_end``."""
    return (
        views.dropna(subset="viewed_at")
        .groupBy(period_end("viewed_at", window_ms).alias("window_end"))
        .agg(F.min("arrived_at").alias("opened_at"))
    )


def get_window_close_times(open_times: DataFrame) -> DataFrame:
    """Return the arrival time, ``closed_at``, at which the watermark closes each window.

    Takes the output of ``get_window_open_times``. The close time is the first arrival in any later
    window, or null for the last window. A view is late if and only if it arrives after that time,
    so this table identifies late views without sorting them. Incorrect client clocks can produce
    as many windows as views, so the windows are not processed in a single task.
    """
    # Negating both times turns the minimum over later rows into a maximum over preceding rows.
    negated = open_times.select(
        "window_end",
        timestamp_millis(-col("window_end")).alias("end"),
        (-unix_micros("opened_at")).alias("opened"),
    )
    with_max = with_preceding_max(
        negated, "opened", time="end", row_id="window_end", name="closed"
    )
    return with_max.select(
        "window_end", timestamp_micros(-col("closed")).alias("closed_at")
    )


def compute_partitioned_watermark(
    messages: DataFrame,
    *,
    tick_ms: int = WINDOW_MS,
    idle_timeout_ms: int = IDLE_TIMEOUT_MS,
) -> DataFrame:
    """Compute the event-time watermark at each tick that has an active partition.

    A partition's watermark is the maximum ``record_ts`` it has delivered. The global watermark
    tracks the minimum across partitions active within ``idle_timeout_ms``, and never decreases.
    """
    arrival_us = unix_micros("arrived_at")
    until_tick_us = pmod(-arrival_us, tick_ms * 1_000)
    next_tick = unix_millis(timestamp_micros(arrival_us + until_tick_us))
    per_partition = messages.groupBy("partition_id", next_tick.alias("tick_ms")).agg(
        F.max("record_ts").alias("greatest"),
        bool_or(until_tick_us < idle_timeout_ms * 1_000).alias("active"),
    )
    # Both running maxima scan one row per tick, regardless of message volume.
    partition_watermark = F.max("greatest").over(
        Window.partitionBy("partition_id").orderBy("tick_ms")
    )
    watermark = F.max("candidate").over(Window.orderBy("tick_ms"))
    return (
        per_partition.withColumn("mark", partition_watermark)
        .filter("active")
        .groupBy("tick_ms")
        .agg(count("*").alias("active_count"), F.min("mark").alias("candidate"))
        .select("tick_ms", "active_count", unix_millis(watermark).alias("watermark_ms"))
    )


def compare_arrival_and_event_time(
    views: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Count views per platform and window by arrival time, by event time and by both."""
    arrival_window = period_start("arrived_at", window_ms)
    event_window = period_start("viewed_at", window_ms)
    in_arrival_window = col("window_start") == arrival_window
    in_event_window = col("window_start") == event_window
    window_starts = array(arrival_window, nullif(event_window, arrival_window))
    return (
        views.withColumn("window_start", explode(window_starts))
        .dropna(subset="window_start")
        .groupBy("window_start", platform_key())
        .agg(
            count_if(in_arrival_window).alias("by_arrival"),
            count_if(in_event_window).alias("by_client"),
            count_if(in_arrival_window & in_event_window).alias("by_both"),
        )
    )


def compute_delay_quantiles(
    views: DataFrame,
    quantiles: Mapping[str, float] = DELAY_QUANTILES,
    *,
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute approximate quantiles of the event-to-arrival delay per platform, in milliseconds.

    Uses mergeable sketches, so a hot platform is never sorted in a single task. Each quantile is
    an observed delay, with a rank error of at most 1/``accuracy`` of the platform's views that
    have an event time.
    """
    percentiles = percentile_approx(_delay_ms(), list(quantiles.values()), accuracy)
    return (
        views.filter(isnotnull("viewed_at"))
        .groupBy(platform_key())
        .agg(
            count("*").alias("view_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _with_lateness(views: DataFrame, window_ms: int) -> DataFrame:
    return (
        with_preceding_max(
            views, "viewed_at", time="arrived_at", row_id="view_id", name="_mark"
        )
        .withColumn("window_end", period_end("viewed_at", window_ms))
        .withColumn("late_by_ms", unix_millis("_mark") - col("window_end"))
        .drop("_mark")
    )


def _delay_ms() -> Column:
    delay_us = unix_micros("arrived_at") - unix_micros("viewed_at")
    return call_function("div", floor_to(delay_us, 1_000), lit(1_000))
