"""Detect near-duplicate documents using the Jaccard similarity of their shingle sets.

A document's shingles are its distinct word n-grams, ASCII-lowercased. A document shorter than the
shingle size has its full word sequence as its only shingle. Two documents are *linked* if their
Jaccard similarity is at least a given percentage, and duplicate groups are the connected
components of that graph. The similarity join is exact, so there are no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from saltsieve.llm.components import connected_components
from saltsieve.llm.shingle_sets import shingle_sets
from saltsieve.llm.voronoi_join import MAX_LEAF_SETS, VoronoiJoin
from saltsieve.storage.scratch import prepare_lookup, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def find_near_duplicates(
    documents: DataFrame,
    *,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    leaf_sets: int = MAX_LEAF_SETS,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``n_links`` (the number of directly linked documents). Text that is null or has no words has an
    empty shingle set and matches nothing. The similarity threshold is inclusive. Rows are
    deduplicated by id, keeping the text that sorts last, and rows with a null id are excluded.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = _deduplicate_by_id(documents.select("doc_id", "text"))
    return _assign_components(texts, words, VoronoiJoin(percent, leaf_sets=leaf_sets))


def drop_near_duplicates(
    documents: DataFrame,
    *,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    leaf_sets: int = MAX_LEAF_SETS,
) -> DataFrame:
    """Keep one row, with the smallest id, from each ``find_near_duplicates`` component.

    All columns are preserved. Rows with a null id cannot be identified, so they are all kept.
    """
    deduped = _deduplicate_by_id(documents)
    components = _assign_components(
        deduped, words, VoronoiJoin(percent, count_links=False, leaf_sets=leaf_sets)
    )
    duplicate_ids = prepare_lookup(
        components.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return deduped.join(
        duplicate_ids, deduped["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _assign_components(
    documents: DataFrame, words: int, similarity_join: VoronoiJoin
) -> DataFrame:
    if words < 1:
        raise ValueError(f"a shingle has at least one word, got {words}")
    texts = documents.select(col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    members, shared_shingles = shingle_sets(texts, words)
    links = similarity_join.links(shared_shingles)
    link_counts = links.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked_sets = connected_components(links).join(link_counts, "node", "left")
    return members.join(
        prepare_lookup(linked_sets), col("set_id") == col("node"), "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "set_id").alias("component_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per non-null id. Only the ids and the rows with duplicate ids are shuffled."""
    counts = documents.dropna(subset="doc_id").groupBy("doc_id").count()
    duplicate_ids = prepare_lookup(counts.filter(col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return documents
    rows = documents.select("doc_id", struct("*").alias("row"))
    max_text_row = max_by("row", struct("row.text")).alias("row")
    deduped = materialize(
        rows.join(duplicate_ids, "doc_id").groupBy("doc_id").agg(max_text_row)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduped)
        .select("row.*")
    )
