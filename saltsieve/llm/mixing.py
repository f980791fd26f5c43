"""Resample the sources of a corpus to target weights without sorting the documents.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, every
document gets a deterministic sampling hash (``draw``), and those at or below a threshold are
included once more. The threshold is found by histogram refinement: word counts are summed by source
and hash prefix, and only the bucket that exhausts the budget is split further. A larger budget only
raises the threshold, so mixes with the same seed are nested: a small trial run sees a subset of
the full run.

The histograms use partial aggregation, so a skewed source costs no more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    lead,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from saltsieve.llm.support.columns import WORD, count_matches, null_to_empty
from saltsieve.storage.scratch import prepare_lookup, materialize

# Weights keyed by source name, or a sequence cycled over the sorted sources (nulls last).
Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 12


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float,
    max_epochs: float,
    seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, and ``copies`` in the mix.

    Each row also includes its source's ``source_size`` and ``target``. A total of ``budget`` times
    the corpus word count is allocated to the sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources.
    Every source meets its target to within half a document.

    A null source is treated as its own source, and sources without a weight get no copies. Null or
    empty text has size 0 and is sampled normally. The sampling hash is derived from ``doc_id`` and
    ``text``, so duplicate rows are sampled together, like one large document. Other columns are
    ignored, and empty input returns no rows. The result is independent of row order and
    partitioning.
    """
    sizes = _sizes(documents, seed)
    quotas = _compute_quotas(sizes, weights, budget, max_epochs)
    return _join_on_source(sizes, quotas).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _num_copies(col("draw")).alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float,
    max_epochs: float,
    seed: int = 0
) -> DataFrame:
    """Repeat each row the number of times given by ``plan_mix``, preserving all columns."""
    quotas = _compute_quotas(_sizes(documents, seed), weights, budget, max_epochs)
    rows = documents.select(
        "source", _sample_hash(seed).alias("draw"), struct("*").alias("row")
    )
    repeats = array_repeat(lit(0), _num_copies(col("draw")).cast("int"))
    return _join_on_source(rows, quotas).select("row", explode(repeats)).select("row.*")


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each source,
    assume all preceding sources are capped and divide the remaining budget by the remaining weight.
    The actual allocation rate is the maximum of these candidates. The windows run in a single
    task, but over only one small row per source.
    """
    weight = col("weight")
    cap = max_epochs * col("source_size").cast("double")
    cap_window = Window.orderBy(try_divide(cap, weight), "source")
    preceding = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(all_rows) - coalesce(
            F.sum(used).over(preceding), lit(0.0)
        )

    remaining_words = remaining(budget * col("source_size"), when(weight > 0, cap))
    rate = coalesce(F.max("rate").over(all_rows), lit(0.0))
    return (
        source_sizes.withColumn("weight", _source_weight(weights))
        .withColumn("rate", try_divide(remaining_words, remaining(weight, weight)))
        .select("source", "source_size", least(cap, weight * rate).alias("target"))
    )


def find_hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` whose sample best matches each ``source`` and ``budget``.

    ``sizes`` holds each document's ``source``, ``draw`` and ``size``. A document is sampled if its
    ``draw`` is at most the threshold. Multiple budgets for a source are solved in the same passes.
    """
    keys = ["source", "budget"]
    # The threshold lies among the hashes starting with ``prefix``, which must supply ``missing``
    # more words. ``threshold`` is the best estimate so far, and is final once ``open`` is false.
    search_state = budgets.select(
        *keys,
        lit(0).cast("bigint").alias("prefix"),
        col("budget").alias("missing"),
        lit(-1).cast("bigint").alias("threshold"),
        (col("budget") > 0).alias("open"),
    )
    resolved = search_state.filter(~col("open"))
    for shift in reversed(range(0, _SAMPLE_HASH_BITS, _BITS_PER_LEVEL)):
        pending = prepare_lookup(
            search_state.filter("open").select(*keys, "prefix", "missing")
        )
        if pending.isEmpty():
            break
        search_state = materialize(
            _refine_boundary_buckets(sizes, pending, keys, shift)
        )
        resolved = resolved.unionByName(search_state.filter(~col("open")))
    return resolved.select(*keys, "threshold")


def _refine_boundary_buckets(
    sizes: DataFrame, pending: DataFrame, keys: Sequence[str], shift: int
) -> DataFrame:
    """Split each boundary bucket on the next hash bits, keeping the one that exhausts the budget."""
    histogram = (
        _join_on_source(sizes, pending)
        .filter(shiftright("draw", shift + _BITS_PER_LEVEL) == col("prefix"))
        .filter(col("size") > 0)
        .groupBy(*keys, "missing", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    bucket_window = Window.partitionBy(*keys).orderBy("bucket")
    words, missing = col("words"), col("missing")
    is_last = lead("bucket").over(bucket_window).isNull()
    nearest_threshold = when(2 * missing >= words, col("high")).otherwise(
        col("low") - 1
    )
    return (
        histogram.withColumns(
            {
                "missing": missing - (F.sum(words).over(bucket_window) - words),
                "is_last": is_last,
            }
        )
        .filter((missing > 0) & ((missing <= words) | col("is_last")))
        .select(
            *keys,
            col("bucket").alias("prefix"),
            "missing",
            nearest_threshold.alias("threshold"),
            (col("low") < col("high")).alias("open"),
        )
    )


def _sizes(documents: DataFrame, seed: int) -> DataFrame:
    """Materialize a narrow table of hashes and word counts so later passes never scan the text."""
    word_count = count_matches(null_to_empty("text"), WORD)
    return materialize(
        documents.select(
            "doc_id",
            "source",
            _sample_hash(seed).alias("draw"),
            word_count.alias("size"),
        )
    )


def _compute_quotas(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Split each source's target into full ``epochs`` and a ``threshold`` for the partial epoch."""
    if budget < 0 or max_epochs < 0:
        raise ValueError("neither the budget nor the number of epochs may be negative")
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = materialize(
        compute_source_targets(source_sizes, weights, budget, max_epochs).withColumn(
            "epochs", epochs
        )
    )
    remainder = col("target") - col("epochs") * col("source_size")
    thresholds = find_hash_thresholds(
        sizes, targets.select("source", remainder.alias("budget"))
    )
    return prepare_lookup(_join_on_source(targets, thresholds))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return array(*(lit(float(weight)) for weight in weights))[
        source_index % len(weights)
    ]


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64("doc_id", "text", lit(seed)), 64 - _SAMPLE_HASH_BITS
    )


def _num_copies(sample_hash: Column) -> Column:
    return col("epochs") + (sample_hash <= col("threshold")).cast("bigint")


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    renamed_lookup = source_lookup.withColumnRenamed("source", "_source")
    return df.join(renamed_lookup, col("source").eqNullSafe(col("_source"))).drop(
        "_source"
    )
