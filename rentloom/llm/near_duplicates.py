"""Near-duplicate document detection by weighted Jaccard similarity, using BagMinHash (Ertl, 2018).

Each text is a multiset of word shingles, weighted by frequency. LSH banding of the signatures generates candidate
pairs, which are verified against the exact multiset overlap. A duplicate class is a connected component of the
verified pairs. Only band hashes are shuffled for the whole corpus; shingles are shuffled only for candidate texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from rentloom.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    mix64,
    expand_counts,
)
from rentloom.llm.corpus import wrap_in_doc_struct, text_hash_key, make_text_udf
from rentloom.llm.linking import (
    TOLERANCE,
    overlap_candidates,
    verify_pairs,
    with_bucket_leaders,
)
from rentloom.operators.components import connected_components
from rentloom.operators.joins import lookup_join
from rentloom.session import scratch_table

# When few Poisson processes remain active, each samples several points per step, up to roughly this many in total.
_POINTS_PER_STEP = 8192
_MAX_POINTS_PER_DRAW = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are lowercased and split on whitespace. A pair with similarity ``s`` shares no band with probability
    ``(1 - s ** band_size) ** bands``: by default 5 in 100,000 at 0.8, and 4 in ten million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    @property
    def share(self) -> float:
        """Minimum overlap of two multisets, as a fraction of the sum of their sizes."""
        return self.threshold / (1 + self.threshold)


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (smallest id in the class) and ``class_size``, comparing the full ``text``.

    A text shorter than the shingle size is a single shingle. A null, empty or blank text matches nothing and forms
    its own class. There is one output row per input row, and repeated rows count as duplicates. Rows with a null id
    are included, but ``class_id`` is null only if the class has no other id. Other columns are ignored, and empty
    input produces empty output.
    """
    doc_nodes, classes = _build_duplicate_classes(docs, config)
    return lookup_join(doc_nodes, classes, ["node"], ["doc_id"]).select(
        "doc_id",
        coalesce("first.doc_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` class, preserving all columns."""
    _, classes = _build_duplicate_classes(docs, config)
    joined = lookup_join(
        wrap_in_doc_struct(docs).withColumn("node", _node_key("doc.")),
        classes,
        ["node"],
        ["doc.doc_id"],
    )
    is_first = (col("node") == col("first.node")) & col("doc.doc_id").eqNullSafe(
        col("first.doc_id")
    )
    deduplicated = joined.where(
        col("first").isNull() | (is_first & (col("first.rows") == 1))
    ).select("doc")
    if not classes.where("first.rows > 1").isEmpty():
        exact_duplicates = joined.where(is_first & (col("first.rows") > 1))
        deduplicated = deduplicated.union(
            exact_duplicates.dropDuplicates(["node"]).select("doc")
        )
    return deduplicated.select("doc.*")


def count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and frequency of each text's distinct shingles, in no particular order."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    text_idx, starts, lengths = words.shingles(shingle_words)
    hashes = words.run_hashes(starts, lengths)
    group_keys = hashes + text_idx.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(group_keys)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = np.diff(group_keys[order]) != 0
    offsets = np.flatnonzero(is_boundary)
    return text_idx[order[offsets[:-1]]], hashes[order[offsets[:-1]]], np.diff(offsets)


def weighted_minhash(
    bag_idx: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_bags: int,
    num_slots: int,
) -> np.ndarray:
    """Compute a BagMinHash signature of length ``num_slots`` for each bag (multiset).

    Two signatures match in any given slot with probability equal to the bags' weighted Jaccard similarity.

    Each unit of an element's weight has a rate-1 Poisson process whose points are assigned to random slots, and
    each slot keeps its minimum. Units are not simulated individually: level ``j`` of a hierarchy is the merged
    process of units ``2 ** (j - 1)`` up to ``2 ** j``. Random bits assign each of its points to one unit, and the
    point is accepted if that unit is within the element's weight. A process stops once it passes the maximum of its
    signature, so in a long text most stop after their first point.
    """
    element_idx, level = expand_counts(1 + np.frexp(weights - 1)[1])
    level_start = (1 << level) >> 1
    rates, residuals = np.maximum(level_start, 1), weights[element_idx] - level_start
    bag_idx, seeds = bag_idx[element_idx], mix64(
        elements[element_idx] + level.astype(np.uint64)
    )
    times, num_drawn = np.zeros(len(seeds)), 0
    signatures = np.full((num_bags, num_slots), np.inf)
    while len(seeds):
        draw_size = min(max(_POINTS_PER_STEP // len(seeds), 1), _MAX_POINTS_PER_DRAW)
        time_bits = mix64(
            seeds
            + np.arange(num_drawn, num_drawn + draw_size, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        slot_bits = (mix64(time_bits) >> 1).view(np.int64)
        points = -np.log(((time_bits >> 11).view(np.int64) + 1) * 2.0**-53) / rates
        points[0] += times
        points = np.cumsum(points, axis=0) if draw_size > 1 else points
        accepted_points = np.where(
            (slot_bits >> 32) & (rates - 1) < residuals, points, np.inf
        )
        slots = bag_idx * num_slots + ((slot_bits & 0xFFFFFFFF) * num_slots >> 32)
        np.minimum.at(signatures.ravel(), slots.ravel(), accepted_points.ravel())
        active = np.flatnonzero(points[-1] < signatures.max(axis=1)[bag_idx])
        bag_idx, seeds, rates, residuals = (
            values[active] for values in (bag_idx, seeds, rates, residuals)
        )
        times = points[-1][active]
        num_drawn = num_drawn + draw_size
    return signatures


def _band_hashes(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    """Return one LSH bucket hash per band for each text that contains words."""
    num_slots = config.bands * config.band_size
    signatures = weighted_minhash(
        *count_shingles(texts, config.shingle_words), len(texts), num_slots
    )
    has_words = np.isfinite(signatures[:, 0])
    # Cast to float32 to drop the low-order bits, where logarithms may differ between machines.
    bands = (
        signatures[has_words]
        .astype(np.float32)
        .view(np.uint32)
        .reshape(-1, config.bands, config.band_size)
    )
    hashes = np.arange(config.bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot in range(config.band_size):
        hashes = mix64(hashes + bands[:, :, slot])
    return to_list_array(
        lengths_to_offsets(has_words * config.bands), hashes.view(np.int64).ravel()
    )


def _shingle_occurrence_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Encode each shingle occurrence as a distinct token, so that set intersection gives the multiset overlap."""
    text_idx, hashes, counts = count_shingles(texts, shingle_words)
    order = np.argsort(text_idx)
    shingle_idx, occurrence = expand_counts(counts[order])
    tokens = hashes[order[shingle_idx]] + occurrence.astype(np.uint64) * GOLDEN_GAMMA
    return to_list_array(
        np.searchsorted(text_idx[order[shingle_idx]], np.arange(len(texts) + 1)),
        tokens.view(np.int64),
    )


def _node_key(prefix: str = "") -> Column:
    """Build a graph node key shared by exact duplicates. Texts without words are keyed by document id."""
    text_col = f"{prefix}text"
    id_col = f"{prefix}doc_id"
    return when(
        col(text_col).rlike(r"[^\x20\x09-\x0D]"), text_hash_key(text_col)
    ).otherwise(xxhash64(lit(0), id_col))


def _build_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``node``, and a lookup table of the nodes in multi-row classes.

    The lookup table maps ``node`` to its class representative (``first``) and ``class_size``.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", _node_key().alias("node"), "text")
    buckets = make_text_udf(
        spark, lambda batch: _band_hashes(batch, config), "array<bigint>"
    )("text")
    sketches = scratch_table(texts.select("doc_id", "node", buckets.alias("buckets")))
    members = (
        sketches.select("node", "buckets")
        .distinct()
        .select("node", explode("buckets").alias("bucket"))
    )
    node_leaders = with_bucket_leaders(members)

    candidates = lookup_join(
        texts,
        scratch_table(node_leaders.select("node").distinct()),
        ["node"],
        ["doc_id"],
        "left_semi",
    )
    shingles = make_text_udf(
        spark,
        lambda batch: _shingle_occurrence_sets(batch, config.shingle_words),
        "array<bigint>",
    )("text")
    shingle_sets = scratch_table(
        candidates.select("node", "text")
        .distinct()
        .select("node", shingles.alias("content"))
    )
    components = connected_components(
        _find_verified_edges(node_leaders, shingle_sets, config.share)
    )

    doc_nodes = sketches.select("doc_id", "node")
    row_counts = doc_nodes.groupBy("node", "doc_id").agg(count("*").alias("rows"))
    first_doc = F.min(
        struct(isnull("doc_id").alias("lacks_id"), "doc_id", "node", "rows")
    ).alias("first")
    nodes = (
        row_counts.groupBy("node")
        .agg(first_doc, F.sum("rows").alias("rows"))
        .join(components, "node", "left")
    )
    duplicates = nodes.where("rows > 1 OR component IS NOT NULL").withColumn(
        "component", coalesce("component", "node")
    )
    duplicates = scratch_table(duplicates)
    totals = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("class_size")
    )
    classes = lookup_join(
        duplicates.select("node", "component"),
        scratch_table(totals),
        ["component"],
        ["node"],
        "inner",
    )
    return doc_nodes, scratch_table(classes.drop("component"))


def _find_verified_edges(
    node_leaders: DataFrame, shingle_sets: DataFrame, min_overlap: float
) -> DataFrame:
    """Return enough verified edges to connect every similar pair that shares an LSH bucket."""

    def is_similar(left: Column, right: Column) -> Column:
        return size(array_intersect(left, right)) + TOLERANCE >= min_overlap * (
            size(left) + size(right)
        )

    leader_edges = verify_pairs(
        node_leaders.select("node", "leader"), shingle_sets, is_similar
    )

    # Group each node under its highest-ranked matching leader. A bucket is resolved if all members match its leader.
    matches = leader_edges.select(
        col("a").alias("node"), col("b").alias("leader"), lit(True).alias("linked")
    )
    is_linked = col("linked").isNotNull() | (col("node") == col("leader"))
    group = struct(
        when(is_linked, col("leader_rank")).otherwise(col("rank")).alias("group_rank"),
        when(is_linked, col("leader")).otherwise(col("node")).alias("group"),
    )
    members = node_leaders.where("size > 2").join(matches, ["node", "leader"], "left")
    members = members.select(
        "bucket",
        "node",
        is_linked.alias("linked"),
        F.max(group).over(Window.partitionBy("node")),
    )
    members = scratch_table(members.toDF("bucket", "node", "linked", "choice"))
    unresolved = scratch_table(members.where("NOT linked").select("bucket").distinct())
    if unresolved.isEmpty():
        return leader_edges
    candidates = (
        lookup_join(members, unresolved, ["bucket"], ["node"], "left_semi")
        .select("node", "choice.*")
        .distinct()
    )
    candidate_sets = scratch_table(candidates.join(shingle_sets, "node")).withColumn(
        "size", size("content")
    )
    tokens = candidate_sets.withColumns({"scope": lit(0), "weight": lit(1)}).withColumn(
        "token", explode("content")
    )
    return leader_edges.union(
        verify_pairs(
            overlap_candidates(tokens.drop("content"), min_overlap),
            shingle_sets,
            is_similar,
        )
    )
