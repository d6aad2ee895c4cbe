"""Benchmark contamination detection using word-level multi-pattern search (Wu and Manber, 1994).

Each n-gram of a benchmark item is a pattern. A cursor reads the block of words that would end a match. The shift
table gives the distance the cursor can skip without missing a pattern, which in clean text is nearly a full window.
When the shift is zero, the block's hash selects a bucket of candidate patterns to verify against the text.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from rentloom.llm.arrays import (
    SPACE,
    TokenizedTexts,
    to_list_array,
    range_coverage_mask,
    expand_counts,
)
from rentloom.llm.corpus import wrap_in_doc_struct, text_hash_key, make_text_udf
from rentloom.operators.joins import lookup_join, size_in_bytes
from rentloom.session import scratch_table

# Words consist of digits, letters (A to Z lowercased) and all non-ASCII characters.
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

_MAX_BLOCK_SIZE = 3
_SHIFT_SLOTS_PER_WORD = 16

# The search of a batch slice is vectorised across many cursors, each covering this many words.
_WORDS_PER_CURSOR = 128

_SEARCH_RESULT_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<bigint>, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    shard_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Search each row's full ``text`` for n-grams of the items in ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Returns ``doc_id``,
    ``n_words``, ``hit_words`` (indices of words covered by a matching n-gram), ``item_ids`` (IDs of matched items,
    as sorted strings) and ``contaminated`` (true if at least ``1 / words_per_hit`` of the words are matched).

    The benchmark is measured and broadcast in shards of about ``shard_bytes``, with one scan of ``docs`` per shard.

    Null and empty texts in either input have no words. Returns one row per row of ``docs``, including duplicates and
    rows with null IDs. Items sharing an ID are listed once; items with a null ID can match but are not listed. Other
    columns are ignored, and an empty benchmark matches nothing.
    """
    results = _search_benchmark_shards(docs, benchmark, window, shard_bytes)
    return results.select(
        "doc.doc_id", "found.*", _is_contaminated(words_per_hit).alias("contaminated")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    shard_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags as contaminated, keeping all columns."""
    return (
        _search_benchmark_shards(docs, benchmark, window, shard_bytes)
        .where(~_is_contaminated(words_per_hit))
        .select("doc.*")
    )


class WuManber:
    """Wu-Manber matcher for patterns of similar length, given as spans of ``source`` and indexed by prefix."""

    def __init__(self, source: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray):
        self._source = source
        self._starts = starts
        self._lengths = lengths
        self._head = int(lengths.min())
        self._block = max(1, min(_MAX_BLOCK_SIZE, self._head // 2))
        max_offset = self._head - self._block
        self._shifts = np.full(
            _SHIFT_SLOTS_PER_WORD * len(source) + 1,
            max_offset + 1,
            np.min_scalar_type(max_offset + 1),
        )
        for offset in range(max_offset + 1):
            self._shifts[self._slots(source, starts + offset)] = max_offset - offset
        keys = self._bucket_keys(source, starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        end = len(words) - self._head + 1
        cursors = np.arange(0, max(end, 0), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(words, cursors + self._head - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidates)

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match. Matches never cross text boundaries."""
        candidates = self.stops(words)
        keys = self._bucket_keys(words, candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        candidate_ids, offsets = expand_counts(
            np.searchsorted(self._keys, keys, "right") - bucket_starts
        )
        starts = candidates[candidate_ids]
        patterns = self._by_bucket[bucket_starts[candidate_ids] + offsets]
        in_bounds = (
            starts + self._lengths[patterns] <= words.first[words.text_of(starts) + 1]
        )
        starts = starts[in_bounds]
        patterns = patterns[in_bounds]
        actual = words.spell(starts, starts + self._lengths[patterns])
        expected = self._source.spell(
            self._starts[patterns], self._starts[patterns] + self._lengths[patterns]
        )
        is_match = np.array([a == b for a, b in zip(actual, expected)], bool)
        return starts[is_match], patterns[is_match]

    def _slots(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return words.run_hashes(starts, self._block) % np.uint64(len(self._shifts))

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by the hash of the prefix's last block, then sort by the hash of earlier words."""
        block_offset = self._head - self._block
        return (
            words.run_hashes(starts + block_offset, self._block) << 32
            | words.run_hashes(starts, block_offset) >> 32
        )


class BenchmarkIndex:
    """Index of distinct benchmark n-grams. Short patterns use separate matchers so they don't limit every shift."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        source = TokenizedTexts(texts, _NORMALISATION_TABLE)
        items, starts, lengths = source.shingles(window)
        hashes = source.run_hashes(starts, lengths)
        order = np.argsort(hashes)
        _, first_indices = np.unique(hashes[order], return_index=True)
        starts, self._lengths = (
            starts[order[first_indices]],
            lengths[order[first_indices]],
        )
        self._item_ids = item_ids
        self._items_of_pattern = to_list_array(
            np.append(first_indices, len(order)), items[order]
        )
        size_classes = np.where(
            self._lengths == window, -1, np.log2(self._lengths).astype(int)
        )
        groups = (
            np.flatnonzero(size_classes == size_class)
            for size_class in np.unique(size_classes)
        )
        self._searches = [
            (group, WuManber(source, starts[group], self._lengths[group]))
            for group in groups
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word indices and matched item IDs for each text."""
        words = TokenizedTexts(texts, _NORMALISATION_TABLE)
        starts = patterns = np.empty(0, np.int64)
        for group, matcher in self._searches:
            match_starts, match_patterns = matcher.occurrences(words)
            starts = np.append(starts, match_starts)
            patterns = np.append(patterns, group[match_patterns])
        hits = np.flatnonzero(
            range_coverage_mask(starts, starts + self._lengths[patterns], len(words))
        )
        hit_words = to_list_array(
            np.searchsorted(hits, words.first), hits - words.first[words.text_of(hits)]
        )

        text_ids = words.text_of(starts)
        item_ids = [[]] * len(texts)
        for text_id in np.unique(text_ids):
            items = (
                self._items_of_pattern.take(np.unique(patterns[text_ids == text_id]))
                .flatten()
                .unique()
            )
            item_ids[text_id] = (
                self._item_ids.take(items).drop_null().unique().sort().to_pylist()
            )
        columns = [
            pa.array(words.counts),
            hit_words,
            pa.array(item_ids, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])


def _is_contaminated(words_per_hit: int) -> Column:
    hit_count = size("found.hit_words").cast("bigint")
    return (hit_count > 0) & (words_per_hit * hit_count >= col("found.n_words"))


def _search_benchmark_shards(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each row as ``doc`` with its results in ``found``. Scans before the last materialise only their hits."""
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    num_shards = max(1, math.ceil(size_in_bytes(items) / shard_bytes))

    def search_shard(shard: int) -> Column:
        shard_table = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(
                *(column.combine_chunks() for column in shard_table.columns), window
            )
        )
        return make_text_udf(
            spark, lambda texts: index.value.search(texts), _SEARCH_RESULT_SCHEMA
        )("doc.text").alias("found")

    keyed = wrap_in_doc_struct(docs).withColumn("key", text_hash_key("doc.text"))
    if num_shards == 1:
        return keyed.select("doc", search_shard(0))

    array_fields = ("hit_words", "item_ids")
    shard_hits = (
        keyed.select("key", search_shard(shard)).where(size("found.hit_words") > 0)
        for shard in range(1, num_shards)
    )
    merge_exprs = (
        flatten(collect_set(col("found")[name])).alias(name) for name in array_fields
    )
    prior_hits = scratch_table(
        reduce(DataFrame.union, map(scratch_table, shard_hits))
        .groupBy("key")
        .agg(*merge_exprs)
    )
    joined = lookup_join(keyed, prior_hits, ["key"], ["doc.doc_id"]).select(
        "doc", *array_fields, search_shard(0)
    )
    union_exprs = (
        array_sort(array_union(col("found")[name], coalesce(name, array()))).alias(name)
        for name in array_fields
    )
    return joined.select("doc", struct("found.n_words", *union_exprs).alias("found"))
