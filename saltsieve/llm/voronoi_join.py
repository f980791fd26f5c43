"""An exact similarity join in the metric space of sets under Jaccard distance.

Some sets are chosen as *pivots*, and each set is assigned to its *home* region, the Voronoi region
of its nearest pivot. If two sets are within the distance threshold (``reach``) but in different
regions, the triangle inequality puts each at most twice that threshold further from the other's
pivot than from its own. Sets in that window are copied to the other region as *replicas*, in one
direction only, so every matching pair is compared exactly once. A region too large for one task is
partitioned recursively (Jacox and Samet, 2008; Silva and Reed, 2012), and one too dense for that is
split into tiles (pairs of blocks).

Unrelated texts are all at distance 1, so a few random pivots would not partition the data. The
first level therefore uses many pivots, about one per cluster of similar sets, and bounds each
region by a *radius* that covers its cluster. A set then needs only its distances to nearby pivots,
which are found by prefix filtering on the rarest shingles it shares with them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from saltsieve.llm.shingle_sets import WEIGHT_MASK, weight_of
from saltsieve.llm.support.columns import index_range, total
from saltsieve.llm.support.tasks import map_groups
from saltsieve.storage.scratch import prepare_lookup, materialize

MAX_LEAF_SETS = 1_024

# Cap the radius of a top-level region at this fraction of the similarity threshold, so a set
# shares shingles with every pivot whose region could contain a match.
_RADIUS_FRACTION = 0.6
_COVER_PASSES = 3
_PIVOTS_PER_SPLIT = 8

# A region is split again only if its load is at most this fraction of its parent's.
_SHRINK_RATIO_THRESHOLD = 0.75
_MAX_DEPTH = 40

# Number of shingle bundles that add as much task load as one extra set.
_BUCKETS_PER_SET = 2_048

# Tolerance that ensures floating-point rounding can only widen a window.
_EPSILON = 1e-9

# Two sets in a region are compared only if their ``marks`` bitmasks are disjoint. Each level has a
# bit for its passive sets, which need no comparison with each other, and a tile has one per side.
_TILE_SIDE_FLAGS = (1 << 61, 1 << 62)

_SET_COLUMNS = ("set_id", "size", "copies", "bundles", "oddness")


@dataclass(frozen=True)
class VoronoiJoin:
    """Links the sets whose Jaccard similarity is at least ``percent``.

    Counting every link in a cluster of near-duplicates takes quadratic time, distributed over
    tiles. Without ``count_links``, sets linked to the same pivot are not compared with each other,
    which gives the same connected components and takes linear time for a dense cluster.
    """

    percent: int
    count_links: bool = True
    leaf_sets: int = MAX_LEAF_SETS

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"the similarity must be above 0 and at most 100, got {self.percent}"
            )

    @property
    def reach(self) -> float:
        """The maximum Jaccard distance between two linked sets."""
        return 1 - self.percent / 100 + _EPSILON

    def links(self, shared_bundles: DataFrame) -> DataFrame:
        """Return edges from set ``a`` to set ``b`` that span each connected component.

        Summing ``links`` over a set's rows gives the document count of all other sets linked to it.
        """
        sets = self._sets(shared_bundles)
        assigned = self._place(self._with_near_pivots(sets, self._cover(sets)), level=0)
        levels, leaves = zip(*self._descend(assigned))
        schema = "a bigint, b bigint, links bigint"
        edges = map_groups(_union(leaves), ["region"], self._join_leaf, schema)
        if not self.count_links:
            pivot_edges = (
                _union(levels).filter("passive").select("set_id", "pivot_id", lit(0))
            )
            edges = edges.union(pivot_edges)
        return materialize(edges)

    def _sets(self, shared_bundles: DataFrame) -> DataFrame:
        """Return the sets with enough shared shingles to match, with bundles sorted rarest first.

        ``oddness`` is the mean rarity of a set's shingles. It is lowest for a cluster's original.
        """
        bundle = col("bundle")
        suffix_fraction = col("onward")
        bundle_fraction = weight_of(bundle) / col("size")
        rarest_first = sort_array(
            collect_list(struct(suffix_fraction, bundle)), asc=False
        )
        is_mid_frequency = (suffix_fraction >= 0.3) & (
            suffix_fraction - bundle_fraction <= 0.7
        )
        return materialize(
            shared_bundles.groupBy("set_id", "size", "copies")
            .agg(
                rarest_first["bundle"].alias("bundles"),
                rarest_first["onward"].alias("onwards"),
                collect_list(when(is_mid_frequency, bundle)).alias("middle"),
                (-F.sum(bundle_fraction * log("holders"))).alias("oddness"),
            )
            .filter(col("onwards")[0] >= 1 - self.reach)
        )

    def _cover(self, sets: DataFrame) -> DataFrame:
        """Select a small number of pivots such that every set is within the ``radius`` of one.

        A set's rarest bundles are its own edits and its most frequent are boilerplate, so sets are
        grouped by a MinHash of their mid-frequency bundles. Each group gets one pivot: on the first
        pass, the set with the lowest ``oddness``. Sets too far from their pivot are retried with
        another hash, and any still uncovered after the last pass become pivots themselves.
        """
        is_too_far = col("distance") > _RADIUS_FRACTION * (1 - self.reach)
        covered = []
        uncovered = sets.select(*_SET_COLUMNS, "middle")
        for attempt in range(_COVER_PASSES):
            salt = lit(attempt)
            minhash = array_min(
                transform("middle", lambda bundle: xxhash64(bundle, salt))
            )
            hashed_sets = uncovered.withColumn("ballot", coalesce(minhash, "set_id"))
            pivot = min_by(
                _pivot_struct(), xxhash64("set_id", salt) if attempt else "oddness"
            )
            pivots = prepare_lookup(
                hashed_sets.groupBy("ballot").agg(pivot.alias("pivot"))
            )
            distances = materialize(self._measure(hashed_sets.join(pivots, "ballot")))
            covered.append(distances.filter(~is_too_far).select("pivot_id", "distance"))
            uncovered = distances.filter(is_too_far).select(uncovered.columns)
            if uncovered.isEmpty():
                break
        all_distances = _union(covered).union(uncovered.select("set_id", lit(0.0)))
        radii = all_distances.groupBy("pivot_id").agg(F.max("distance").alias("radius"))
        return sets.join(prepare_lookup(radii), col("set_id") == col("pivot_id"))

    def _with_near_pivots(self, sets: DataFrame, pivots: DataFrame) -> DataFrame:
        """Join each set to every pivot whose region could contain a match for it."""

        def explode_prefix(radius: Column | float) -> Column:
            """Explode a set's rarest bundles for prefix filtering.

            Two sets within ``radius + reach`` have their rarest shared bundle in this prefix.
            """
            prefix = F.filter(
                "onwards", lambda fraction: fraction >= 1 - radius - self.reach
            )
            return explode(F.slice("bundles", 1, size(prefix))).alias("bundle")

        inverted_index = (
            pivots.select(explode_prefix(col("radius")), "pivot_id")
            .groupBy("bundle")
            .agg(sort_array(collect_list("pivot_id")).alias("pivot_ids"))
        )
        candidates = (
            sets.select("set_id", explode_prefix(_RADIUS_FRACTION * (1 - self.reach)))
            .join(prepare_lookup(inverted_index), "bundle")
            .groupBy("set_id")
            .agg(array_distinct(flatten(collect_set("pivot_ids"))).alias("pivot_ids"))
        )
        pairs = (
            sets.join(candidates, "set_id")
            .select(*_SET_COLUMNS, explode("pivot_ids").alias("pivot_id"))
            .join(
                prepare_lookup(pivots.select("pivot_id", "radius", _pivot_struct())),
                "pivot_id",
            )
        )
        nearby_pairs = self._measure(pairs).filter(
            col("distance") <= col("radius") + self.reach
        )
        return nearby_pairs.withColumns(
            {
                "region": lit(""),
                "marks": lit(0).cast("bigint"),
                "parent_load": lit(np.inf),
            }
        )

    def _measure(self, pairs: DataFrame) -> DataFrame:
        """Replace ``pivot`` with its id and rank, the Jaccard ``distance`` and a ``linked`` flag."""
        shared_weight = total(
            transform(array_intersect("bundles", "pivot.bundles"), weight_of)
        )
        is_self_pair = col("set_id") == col("pivot.set_id")
        intersection_size = col("common")
        union_size = col("size") + col("pivot.size") - intersection_size
        intersection_expr = when(is_self_pair, col("size")).otherwise(shared_weight)
        return (
            # The generator blocks predicate pushdown, which would recompute the intersection.
            pairs.withColumn("common", explode(array(intersection_expr)))
            .withColumns(
                {
                    "pivot_id": col("pivot.set_id"),
                    "pivot_rank": struct("pivot.oddness", "pivot.set_id"),
                    "distance": 1 - intersection_size / union_size,
                    "linked": 100 * intersection_size >= self.percent * union_size,
                }
            )
            .drop("pivot", "common")
        )

    def _place(self, pivot_distances: DataFrame, level: int) -> DataFrame:
        """Assign each set to its home region and replicate it to regions whose window it is in.

        Sets are replicated only towards pivots with lower ``oddness``, so a cluster's core is never
        copied to the regions of its outliers.
        """
        distance = col("distance")
        candidate = when(
            distance <= col("radius"), struct("distance", "pivot_rank", "radius")
        )
        nearest_pivot = F.min(candidate).over(Window.partitionBy("set_id", "region"))
        # A match outside the radius of the set's home region may belong to any nearby pivot.
        is_near_boundary = col("home.distance") + self.reach > col("home.radius")
        in_window = is_near_boundary | (
            distance <= col("home.distance") + 2 * self.reach
        )
        is_replica = col("pivot_rank") != col("home.pivot_rank")
        is_passive = is_replica if self.count_links else col("linked")
        return materialize(
            pivot_distances.withColumn("home", nearest_pivot)
            .filter(in_window & (col("pivot_rank") <= col("home.pivot_rank")))
            .select(
                concat_ws("/", "region", "pivot_id").alias("region"),
                (col("marks") + when(is_passive, 1 << level).otherwise(0)).alias(
                    "marks"
                ),
                is_passive.alias("passive"),
                *_SET_COLUMNS,
                "pivot_id",
                "distance",
                "parent_load",
            )
        )

    def _descend(self, assigned: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Split oversized regions recursively, yielding each level's assignments and leaf tiles."""
        set_load = 1 + size("bundles") / _BUCKETS_PER_SET
        load = col("load")
        for level in range(1, _MAX_DEPTH + 1):
            can_split = (
                (load > self.leaf_sets)
                & (col("radius") > self.reach)
                & (load <= _SHRINK_RATIO_THRESHOLD * col("load_before"))
                & lit(level < _MAX_DEPTH)
            )
            regions = prepare_lookup(
                assigned.groupBy("region")
                .agg(
                    count("*").alias("sets"),
                    F.sum(set_load).alias("load"),
                    F.sum(when(~col("passive"), set_load)).alias("active_load"),
                    F.max("distance").alias("radius"),
                    F.max("parent_load").alias("load_before"),
                )
                .filter((col("sets") > 1) & (col("active_load") > 0))
            )
            yield assigned, self._tiles(
                assigned.join(regions.filter(~can_split), "region")
            )
            if regions.filter(can_split).isEmpty():
                return
            oversized = assigned.join(regions.filter(can_split), "region").withColumn(
                "parent_load", load
            )
            set_hash = xxhash64("set_id", lit(level))
            pivots = oversized.groupBy(
                "region", pmod(set_hash, _PIVOTS_PER_SPLIT).alias("seat")
            ).agg(min_by(_pivot_struct(), set_hash).alias("pivot"))
            pairs = oversized.join(prepare_lookup(pivots), "region").withColumn(
                "radius", lit(np.inf)
            )
            assigned = self._place(self._measure(pairs), level)

    def _tiles(self, df: DataFrame) -> DataFrame:
        """Split large regions into blocks, and pair each block of active sets with every block.

        A region that fits in one task is a single block, and therefore a single tile.
        """
        is_large = col("load") > self.leaf_sets
        block_size = self.leaf_sets / 2
        n_active = when(is_large, ceil(col("active_load") / block_size)).otherwise(1)
        passive_load = col("load") - col("active_load")
        n_passive = when(is_large, ceil(passive_load / block_size)).otherwise(0)
        in_passive_block = is_large & col("passive")
        set_hash = xxhash64("set_id")
        block_id = when(
            in_passive_block, n_active + pmod(set_hash, n_passive)
        ).otherwise(pmod(set_hash, n_active))
        n_partners = when(in_passive_block, n_active).otherwise(n_active + n_passive)

        block, partner = col("block"), col("partner")
        side = (
            when(block < partner, _TILE_SIDE_FLAGS[0])
            .when(block > partner, _TILE_SIDE_FLAGS[1])
            .otherwise(0)
        )
        tile_id = concat_ws(
            ":", "region", least(block, partner), greatest(block, partner)
        )
        return (
            df.withColumn("block", block_id)
            .withColumn("partner", explode(index_range(n_partners)))
            .select(
                tile_id.alias("region"),
                (col("marks") + side).alias("marks"),
                *_SET_COLUMNS,
            )
        )

    def _join_leaf(self, leaf: pa.Table) -> pa.Table:
        ids, sizes, doc_counts, skip_masks = (
            leaf[name].to_numpy() for name in ("set_id", "size", "copies", "marks")
        )
        intersections = _count_pairwise_intersections(leaf["bundles"].combine_chunks())
        adjacency = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
        adjacency &= (skip_masks[:, None] & skip_masks) == 0
        np.fill_diagonal(adjacency, False)
        edges = pa.table(
            {
                "a": ids,
                "b": _label_connected_components(ids, adjacency),
                "links": adjacency @ doc_counts,
            }
        )
        return edges.filter(adjacency.any(axis=1))


def _pivot_struct() -> Column:
    return struct("set_id", "size", "bundles", "oddness").alias("pivot")


def _count_pairwise_intersections(sets: pa.ListArray) -> np.ndarray:
    """Count the shingles each pair of sets shares, multiplying their incidence matrix in chunks."""
    rows = sets.value_parent_indices().to_numpy()
    bundles, columns = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(bundles), _BUCKETS_PER_SET):
        weights = bundles[start : start + _BUCKETS_PER_SET] & WEIGHT_MASK
        in_chunk = (columns >= start) & (columns < start + len(weights))
        incidence = np.zeros((len(sets), len(weights)))
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence * weights) @ incidence.T
    return intersections


def _label_connected_components(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    labels = ids.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
