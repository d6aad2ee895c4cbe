"""Exact substring deduplication across a corpus, using relative Lempel-Ziv parsing.

Text is factorised greedily against reference blocks that together hold the corpus: at each word, a match in the
reference is extended as far as possible. Factors at least one window long are duplicate spans. A greedy parse can
split a repeat that has a different source, so windows that straddle the end of a factor are looked up as well.

Parsing every document against every block would be quadratic. Instead, the blocks are indexed by minimizers
(Roberts et al., 2004): consecutive windows that share their minimum-hash sub-window form a passage. That sub-window,
the anchor, determines the only block in which those windows can match. A passage whose anchor occurs once contains
only literals and is skipped. The result is exact, and the parsing cost scales only with the amount of repeated text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from rentloom.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    range_coverage_mask,
)
from rentloom.llm.corpus import iter_batch_slices, text_hash_key, make_text_udf
from rentloom.operators.joins import lookup_join, salted_join
from rentloom.session import scratch_table

_PASSAGES_PER_BLOCK = 10_000
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, passages_per_anchor: int = 2000
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in ``docs``.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including
    repeats within one text. Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word offsets, end
    exclusive) and ``kept_text`` (the remaining words joined by single spaces). To limit skew, an anchor with more
    than ``passages_per_anchor`` distinct passages is distributed across blocks by window; the result is unchanged.

    Null and empty texts have no words. Each input row produces one output row, even if its id is null; duplicate
    rows count as repeated text. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", "text", text_hash_key().alias("key"))
    anchor_index = scratch_table(_build_anchor_index(texts, window))
    passages = scratch_table(_find_shared_passages(texts, anchor_index, window))
    passages, passage_count = _split_hot_anchors(passages, window, passages_per_anchor)
    factors = scratch_table(_find_long_factors(passages, passage_count, window))

    occurrences = passages.select("key", "offset", "passage")
    span = struct(
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    matches = salted_join(occurrences, factors, ["passage"], ["key", "offset"], "inner")
    spans = scratch_table(matches.groupBy("key").agg(collect_set(span).alias("spans")))
    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        _remove_spans,
        f"n_words bigint, n_removed bigint, spans {_SPANS_SCHEMA}, kept_text string",
    )
    with_spans = salted_join(
        texts,
        spans,
        ["key"],
        ["doc_id"],
        tally=anchor_index.withColumn("count", lit(1)),
    )
    return with_spans.select(
        "doc_id", remove_spans_udf("text", "spans").alias("cut")
    ).select("doc_id", "cut.*")


def find_anchored_passages(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor hash of each run of consecutive windows that share a minimizer."""
    anchor_length = max(1, window * 4 // 9)
    _, starts = words.windows(window)
    positions = np.arange(max(len(words) - anchor_length + 1, 0))
    hashes = words.run_hashes(positions, anchor_length)

    # Pack the position into the low bits so the sliding minimum also gives its index (leftmost on ties).
    minima = hashes >> 32 << 32 | positions.astype(np.uint64)
    width = 1
    n_candidates = window - anchor_length + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    anchors = (minima[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    runs = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
    return (
        starts[runs[:-1]],
        starts[runs[1:] - 1] + window,
        hashes[anchors[runs[:-1]]].view(np.int64),
    )


def factorise(
    block: TokenizedTexts, has_duplicate: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Parse a block's passages against the block in lockstep and return the starts and ends of the long factors.

    A factor cannot use its own position as its source unless its passage represents several identical passages.
    """
    passages, starts = block.windows(window)
    hashes = block.run_hashes(starts, window)
    order = np.argsort(hashes)
    matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    sources = np.full(len(block), -1)
    sources[starts[order[matches]]] = starts[order[matches + 1]]
    sources[starts[order[matches + 1]]] = starts[order[matches]]
    sources[starts[has_duplicate[passages]]] = starts[has_duplicate[passages]]
    match_starts = np.append(np.flatnonzero(sources >= 0), len(block))

    word_ids = (
        to_binary_array(block.bounds, block.data).dictionary_encode().indices.to_numpy()
    )
    words_left = np.repeat(block.first[1:], block.counts) - np.arange(len(block))
    offsets = np.arange(block.counts.max() + 1)
    cursors, limits, factors = block.first[:-1], block.first[1:], []
    while len(cursors):
        # Skip to the next matching window; the words before it are literals.
        cursors = match_starts[np.searchsorted(match_starts, cursors)]
        cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        target, reference = (
            word_ids.take(pos[:, None] + offsets, mode="clip")
            for pos in (cursors, sources[cursors])
        )
        max_lengths = np.minimum(words_left[cursors], words_left[sources[cursors]])
        lengths = ((target == reference) & (offsets < max_lengths[:, None])).argmin(
            axis=1
        )
        factors.append(np.stack([cursors, cursors + lengths])[:, lengths >= window])
        # Resume at the first window that extends past the end of the factor.
        cursors = cursors + np.maximum(lengths - window + 1, 1)
    return tuple(np.hstack(factors))


def _build_anchor_index(texts: DataFrame, window: int) -> DataFrame:
    """Return each row's ``key`` and ``doc_id`` with the ordered ``anchors`` of its passages."""

    def compute_anchors(batch: pa.Array) -> pa.Array:
        words = TokenizedTexts(batch)
        starts, _, anchors = find_anchored_passages(words, window)
        return to_list_array(np.searchsorted(starts, words.first), anchors)

    anchors = make_text_udf(texts.sparkSession, compute_anchors, "array<bigint>")(
        "text"
    )
    return texts.select("key", "doc_id", anchors.alias("anchors"))


def _find_shared_passages(
    texts: DataFrame, anchor_index: DataFrame, window: int
) -> DataFrame:
    """Extract passages with a repeated anchor, once per distinct text; ``copies`` counts the text's occurrences."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in iter_batch_slices(full_batch["text"])
        ):
            words = TokenizedTexts(batch["text"])
            starts, ends, anchors = find_anchored_passages(words, window)
            row_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
            selected = (
                np.searchsorted(starts, words.first)[row_indices]
                + batch["wanted"].flatten().to_numpy()
            )
            for offset in range(0, len(selected), _PASSAGES_PER_BLOCK):
                rows, chunk = (
                    values[offset : offset + _PASSAGES_PER_BLOCK]
                    for values in (row_indices, selected)
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "copies": batch["copies"].take(rows),
                        "offset": (starts[chunk] - words.first[rows]).astype(np.int32),
                        "anchor": anchors[chunk],
                        "text": pa.array(
                            words.spell(starts[chunk], ends[chunk]), pa.string()
                        ),
                    }
                )

    occurrences = anchor_index.select(
        "key", "doc_id", posexplode("anchors").alias("ordinal", "anchor")
    )
    shared_anchors = scratch_table(
        occurrences.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    by_text = salted_join(
        occurrences, shared_anchors, ["anchor"], ["doc_id", "ordinal"], "left_semi"
    ).groupBy("key")
    ordinals = collect_set("ordinal")
    copies = (F.count("*") / size(ordinals)).cast("bigint")
    candidates = by_text.agg(
        F.min("doc_id").alias("doc_id"),
        ordinals.alias("wanted"),
        copies.alias("copies"),
    )

    join_key = xxhash64("key", "doc_id").alias("row")
    candidates = scratch_table(candidates.select(join_key, "wanted", "copies"))
    matched = texts.select(join_key, "key", "text").join(candidates, "row")
    passages = matched.mapInArrow(
        extract_passages,
        "key bigint, copies bigint, offset int, anchor bigint, text string",
    )
    return passages.withColumn("passage", xxhash64("text"))


def _split_hot_anchors(
    passages: DataFrame, window: int, max_passages: int
) -> tuple[DataFrame, int]:
    """Split passages of hot anchors into windows anchored by their own hash; also return a bound on the new count."""
    distinct_counts = passages.groupBy("anchor").agg(
        count_distinct("passage").alias("passages")
    )
    hot_anchors = scratch_table(distinct_counts.where(col("passages") > max_passages))
    count = passages.count()
    hot_count = hot_anchors.agg(F.sum("passages")).first()[0]
    if not hot_count:
        return passages, count
    joined = lookup_join(passages, hot_anchors, ["anchor"], ["key", "offset"])
    hot_passages = joined.where(col("passages").isNotNull()).withColumn(
        "words", split("text", " ")
    )
    starts = hot_passages.withColumn(
        "start", explode(sequence(lit(0), size("words") - window))
    )
    text = array_join(F.slice("words", col("start") + 1, window), " ")
    windows = starts.select(
        "key",
        "copies",
        (col("offset") + col("start")).alias("offset"),
        text.alias("text"),
    )
    anchored = windows.withColumns(
        {"anchor": xxhash64("text"), "passage": xxhash64("text")}
    )
    return (
        joined.where(col("passages").isNull()).drop("passages").unionByName(anchored),
        count + hot_count * window,
    )


def _find_long_factors(
    passages: DataFrame, passage_count: int, window: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of factors of at least ``window`` words for each distinct ``passage``."""

    def parse_block(block: pa.Table) -> pa.Table:
        words = TokenizedTexts(block["text"].combine_chunks())
        starts, ends = factorise(words, block["copies"].to_numpy() > 1, window)
        row_indices = words.text_of(starts)
        start, end = (
            (pos - words.first[row_indices]).astype(np.int32) for pos in (starts, ends)
        )
        return pa.table(
            {"passage": block["passage"].take(row_indices), "start": start, "end": end}
        )

    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(math.ceil(passage_count / _PASSAGES_PER_BLOCK), 4 * n_partitions)
    deduplicated = passages.groupBy("anchor", "passage", "text").agg(
        F.sum("copies").alias("copies")
    )
    by_block = (
        deduplicated.withColumn("block", pmod("anchor", lit(n_blocks)))
        .drop("anchor")
        .groupBy("block")
    )
    return by_block.applyInArrow(parse_block, "passage bigint, start int, end int")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove the words they cover."""
    words = TokenizedTexts(texts)
    base = np.repeat(words.first[:-1], spans.value_lengths().fill_null(0).to_numpy())
    removed = range_coverage_mask(
        *(base + bound.to_numpy() for bound in spans.flatten().flatten()), len(words)
    )

    is_boundary = np.diff(removed, prepend=False, append=False)
    is_boundary[words.first] = True
    starts = np.flatnonzero(is_boundary[:-1] & removed)
    ends = np.flatnonzero(is_boundary[1:] & removed) + 1
    base = words.first[words.text_of(starts)]
    merged = pa.StructArray.from_arrays(
        [(pos - base).astype(np.int32) for pos in (starts, ends)], ["start", "end"]
    )

    lengths = np.diff(words.bounds)
    kept_text = to_binary_array(
        lengths_to_offsets(lengths * ~removed)[words.first],
        words.data[np.repeat(~removed, lengths)],
    )
    columns = {
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(removed)[words.first]),
        "spans": to_list_array(np.searchsorted(starts, words.first), merged),
        "kept_text": pc.ascii_rtrim(kept_text.view(pa.string()), " "),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
