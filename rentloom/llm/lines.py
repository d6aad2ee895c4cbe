"""Corpus-wide exact and near-duplicate line removal.

Each line is normalised to its lower-case words, and identical lines collapse into one node. An edit changes at most
four of a line's word 4-grams, so a line with too many n-grams that appear in no other line of similar length cannot
have a near-duplicate and is filtered out. The filter is then reapplied to the remaining candidates, among which far
fewer n-grams repeat by chance.

Each candidate gets a 64-bit SimHash (Charikar, 2002), which is split into blocks. By the pigeonhole principle,
fingerprints within a small Hamming distance match in a minimum number of blocks, so every combination of that many
blocks is a bucket key (Manku et al., 2007). Each half of the line is also a bucket key. Both schemes can miss
scattered edits, so prefix filtering (Xiao et al., 2008) also buckets a line by its rarest n-grams, taking one more
than the allowed edits can change: similar lines always share one of them. A line joins the group of a bucket's leader
if their edit similarity meets the threshold, and linked groups are merged. Large buckets get additional, randomly
chosen leaders. Only lines in different groups then need comparing, which avoids pairwise comparison of the variants
of one line. The first occurrence in each connected component is kept.

Only built-in Spark expressions are used. The normalised lines are shuffled and written once; the rest of the search
shuffles only hashes and counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    desc,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    least,
    levenshtein,
    lit,
    log,
    lpad,
    max_by,
    min_by,
    monotonically_increasing_id,
    nvl,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from rentloom.functions.common import with_pushdown_barrier
from rentloom.llm.corpus import wrap_in_doc_struct
from rentloom.llm.linking import TOLERANCE, verify_distinct_pairs, overlap_candidates
from rentloom.operators.components import connected_components
from rentloom.operators.joins import lookup_join, salted_join
from rentloom.session import scratch_table

# A sequence of letters, marks and digits. The first branch is a fast path that skips the category lookup for a-z.
_WORD_PATTERN = r"[a-z]+[\p{L}\p{M}\p{N}]*|[\p{L}\p{M}\p{N}]+"

# Space-separated words. Listed code points below 256 use a lookup table, which is much faster than a Unicode category.
_LATIN1_WORD_CHARS = "".join(
    filter(lambda char: char.isalnum() and not char.isupper(), map(chr, range(256)))
)
_PHRASE_PATTERN = rf"(?! )(?:[{_LATIN1_WORD_CHARS} ]+|\p{{L}}+|[\p{{M}}\p{{N}}]+)++"

_MAX_WORD_WEIGHT = 6
_LENGTH_BITS = 4
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1
_SYMBOL_MASK = (1 << 20) - 1
_MIN_HALF_WORDS = 4
_WORDS_PER_CHUNK = 1000

# In a large corpus most trigrams repeat by chance, so filtering and bucketing use longer n-grams.
_MAX_NGRAM_LENGTH = 4

# A band is a log-scale bin of line length, about 6% wide. The longest lines share the last band. Bands use only half
# of their bit range, so that the last band of one n-gram is never close to the first band of the next.
_BAND_SCALE = 16
_BAND_BITS = 8
_MAX_BAND = (1 << _BAND_BITS - 1) - 1

# There is one n-gram per word in the corpus. They are counted in this many parts, so only one is on disk at a time.
_NGRAM_PARTS = 2

# N-grams are shuffled and sorted in arrays of about this size, which is much cheaper than one row per n-gram.
_NGRAMS_PER_ARRAY = 100_000

# The most common n-grams in a sample are known to repeat, so their rows can be spread across tasks to avoid skew.
_SAMPLE_FRACTION = 0.01
_MIN_COMMON_SAMPLE_COUNT = 10
_MAX_COMMON_NGRAMS = 50_000

# Votes for every 13th fingerprint bit are packed into the lanes of one sum, so 13 sums cover all 64 bits.
_LANE_BITS = 13
_LANE_ONES = sum(1 << bit for bit in range(0, 64, _LANE_BITS))
_ANSI_MODE_SETTING = "spark.sql.ansi.enabled"

# Number of hash bins in a line's word histogram (the `outline` column).
_HISTOGRAM_BINS = 32

# Buckets with no more cross-group pairs than a bucket of this size are paired directly; others use prefix filtering.
_SMALL_BUCKET_SIZE = 16


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Thresholds for treating two lines as near-duplicates.

    Two lines match if their word-level edit distance is at most ``1 - similarity`` times the longer line's length.
    All such lines are connected, regardless of their fingerprints. Lines whose fingerprints differ in at most
    ``max_distance`` bits or ``blocks`` also share a SimHash bucket. The defaults give 20 buckets of 32 bits per
    fingerprint, which suits up to a few billion distinct lines; eight blocks give 56 buckets of 40 bits.
    """

    similarity: float = 0.8
    max_distance: int = 3
    blocks: int = 6

    def run_length(self, max_length: int) -> int:
        """Return the largest n-gram length at which the allowed edits cannot change every n-gram of a line."""
        return max(
            length
            for length in range(1, max_length + 1)
            if length * (1 - self.similarity) <= 1
        )

    def intact_runs(self, n_words: Column, length: int) -> Column:
        """Return how many n-grams of ``length`` words a line must share with a similar line, shorter or longer."""
        return n_words + (length - 1) - length * self.allowed_edits(n_words)

    def allowed_edits(self, n_words: Column) -> Column:
        """Return the maximum edit distance between two similar lines, where the longer has ``n_words`` words."""
        return (1 - self.similarity) * n_words + TOLERANCE

    def band_reach(self) -> int:
        """Return the maximum difference between the length bands of two similar lines."""
        return min(
            math.ceil(
                -_BAND_SCALE * math.log(max(self.similarity - 2 * TOLERANCE, TOLERANCE))
            ),
            _MAX_BAND,
        )

    def buckets(self, fingerprint: Column) -> Column:
        """Return an array of bucket keys, one per block combination: its index followed by the bits of its blocks."""
        bounds = [64 * block // self.blocks for block in range(self.blocks + 1)]
        keys = []
        for index, block_ranges in enumerate(
            combinations(pairwise(bounds), self.blocks - self.max_distance)
        ):
            key = lit(index).cast("bigint")
            for low, high in block_ranges:
                bits = shiftright(fingerprint, low).bitwiseAND((1 << high - low) - 1)
                key = shiftleft(key, high - low).bitwiseOR(bits)
            keys.append(key)
        return array(*keys)


@dataclass(frozen=True)
class _OccurrenceBitLayout:
    """Bit layout of a packed n-gram occurrence. From high to low bits: n-gram hash (``run``), length band, node id."""

    node_bits: int
    band_reach: int

    def packed(self, run: Column, band: Column, node: Column) -> Column:
        return shiftleft(
            shiftleft(run, _BAND_BITS).bitwiseOR(band), self.node_bits
        ).bitwiseOR(node)

    def run(self, occurrence: Column) -> Column:
        return shiftright(occurrence, self.node_bits + _BAND_BITS)

    def node(self, occurrence: Column) -> Column:
        return occurrence.bitwiseAND((1 << self.node_bits) - 1)

    def meet(self, lower: Column, upper: Column) -> Column:
        """Return whether two ordered occurrences have the same n-gram and compatible length bands."""
        return (
            shiftright(upper, self.node_bits) - shiftright(lower, self.node_bits)
            <= self.band_reach
        )


def dedupe_lines(
    docs: DataFrame, likeness: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate lines and return each row's ``doc_id``, ``n_lines``, ``n_removed`` and remaining ``text``.

    The full ``text`` is split on line feeds. In each duplicate group, the first line in the document with the lowest
    ``doc_id`` is kept verbatim; null ids sort last. Lines without letters or digits are always kept. A null text stays
    null and has no lines. Rows with the same id and text count as one document, and each receives its result. Other
    columns are ignored, and empty input produces empty output.
    """
    deduped = _remove_duplicate_lines(docs, likeness)
    n_lines, n_kept = (
        coalesce(array_size(name), lit(0)).cast("bigint") for name in ("lines", "kept")
    )
    return deduped.select(
        "doc.doc_id",
        n_lines.alias("n_lines"),
        (n_lines - n_kept).alias("n_removed"),
        "text",
    )


def drop_repeated_lines(
    docs: DataFrame, likeness: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate like :func:`dedupe_lines`, but keep all columns and drop documents that lose all their words."""
    deduped = _remove_duplicate_lines(docs, likeness).where(
        col("firsts").isNotNull() | ~_has_words(col("doc.text"))
    )
    return deduped.select(
        col("doc").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its ``node``, ``n_words``, ``fingerprint`` and ``halves``, keyed by the other columns.

    Each distinct word votes on every SimHash bit. Short words are common to all lines, so they get less weight than
    long ones. Positive and negative votes cancel out, so the lanes can hold several thousand distinct words; beyond
    that some bits may be wrong, but consistently so for similar lines. Lines without words are dropped.
    """
    key_cols = [name for name in lines.columns if name != "line"]
    codes = transform(_split_words(col("line")), _encode_word).alias("words")
    return _fingerprint_encoded_lines(
        _normalise_lines(lines).select(*key_cols, codes), key_cols
    )


def _fingerprint_encoded_lines(encoded: DataFrame, key_cols: list[str]) -> DataFrame:
    """Fingerprint lines whose ``words`` are already split and encoded. See :func:`fingerprint_lines`."""
    nodes = encoded.select(
        *key_cols,
        xxhash64("words").alias("node"),
        size("words").alias("n_words"),
        "words",
    )
    halves = {
        f"half_{index}": half for index, half in enumerate(_hash_halves(col("words")))
    }
    words = nodes.withColumns(halves).withColumn(
        "word", explode(array_distinct("words"))
    )
    weight = least(
        greatest(col("word").bitwiseAND(_LENGTH_MASK) - 2, lit(1)),
        lit(_MAX_WORD_WEIGHT),
    )

    def build_majority_sql(offset: int) -> str:
        vote = f"(shiftleft(shiftright(hash, {offset}) & {_LANE_ONES}L, 1) - {_LANE_ONES}L) * weight"
        # Adding 1024 to every lane prevents borrows between lanes and sets bit 10 in the non-negative ones.
        return f"shiftleft(shiftright(sum({vote}) + {_LANE_ONES << 10}L, 10) & {_LANE_ONES}L, {offset})"

    fingerprint = expr(" | ".join(map(build_majority_sql, range(_LANE_BITS)))).alias(
        "fingerprint"
    )
    distinct_halves = array_except(array(*map(F.max, halves)), array(lit(None))).alias(
        "halves"
    )
    with _wrapping_arithmetic(encoded.sparkSession):
        votes = words.withColumns({"hash": xxhash64("word"), "weight": weight})
        return votes.groupBy(*key_cols, "node", "n_words").agg(
            fingerprint, distinct_halves
        )


@contextmanager
def _wrapping_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Disable ANSI mode so DataFrames built in the block wrap on integer overflow and skip the costly checks."""
    previous_mode = spark.conf.get(_ANSI_MODE_SETTING)
    spark.conf.set(_ANSI_MODE_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(_ANSI_MODE_SETTING, previous_mode)


def _hash_halves(words: Column) -> list[Column]:
    """Hash the first and last half of the words, and again at the half length for one word fewer if that differs."""
    count = size("words")
    half, shorter = (
        least(greatest(shiftright(n, 1), lit(_MIN_HALF_WORDS)), count)
        for n in (count, count - 1)
    )

    def hash_ends(length: Column) -> list[Column]:
        return [
            xxhash64(F.slice(words, start, length))
            for start in (lit(1), count - length + 1)
        ]

    return [
        *hash_ends(half),
        *(when(shorter < half, end_hash) for end_hash in hash_ends(shorter)),
    ]


def _normalise_lines(lines: DataFrame) -> DataFrame:
    """Normalise each ``line`` to lower-case words separated by single spaces. Lines without words are dropped."""
    phrases = rtrim(
        array_join(regexp_extract_all(F.lower("line"), lit(_PHRASE_PATTERN), 0), " ")
    )
    single_spaced = when(
        col("line").contains("  "), regexp_replace("line", "  +", " ")
    ).otherwise(col("line"))
    return (
        lines.where(_has_words(col("line")))
        .withColumn("line", phrases)
        .withColumn("line", single_spaced)
    )


def _split_words(line: Column) -> Column:
    """Split a normalised line into words."""
    return split(line, " ")


def _encode_word(word: Column) -> Column:
    """Encode a word as its hash, with its length in the low bits. Spark compares integers much faster than strings."""
    return shiftleft(F.hash(word), _LENGTH_BITS).bitwiseOR(
        least(octet_length(word), lit(_LENGTH_MASK))
    )


def _code_to_symbol(code: Column) -> Column:
    """Truncate a word code to a 20-bit symbol."""
    return shiftright(code, _LENGTH_BITS).bitwiseAND(_SYMBOL_MASK)


def _band(n_words: Column) -> Column:
    return least(floor(log(n_words) * _BAND_SCALE), lit(_MAX_BAND))


def _extract_ngrams(lines: DataFrame, length: int) -> DataFrame:
    """Return ``node``, ``band``, ``hash`` and ``part`` for each n-gram of ``words``, which may be strings or codes.

    N-grams extend past both ends of the line, so each word appears in ``length`` of them. The part depends only on
    the last word, so n-grams in other parts can be filtered out before hashing.
    """
    banded = lines.withColumn("band", _band(col("n_words")))
    end_positions = banded.withColumn(
        "end", explode(sequence(lit(0), col("n_words") + (length - 2)))
    )
    words = [get("words", col("end") - offset) for offset in range(length)]
    hashed = xxhash64(col("end") < length - 1, *words)
    return end_positions.select(
        "node",
        "band",
        hashed.alias("hash"),
        pmod(F.hash(words[0]), lit(_NGRAM_PARTS)).alias("part"),
    )


def _has_words(text: Column) -> Column:
    return coalesce(text.rlike(_WORD_PATTERN), lit(False))


def _remove_duplicate_lines(
    docs: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Return each row as a ``doc`` struct, with its original ``lines`` and deduplicated ``text``.

    ``firsts`` holds the line numbers of first occurrences, and ``kept`` those of all retained lines.
    """
    keyed = wrap_in_doc_struct(docs).withColumn(
        "key", xxhash64("doc.doc_id", "doc.text")
    )
    lines = keyed.select(
        "doc.doc_id",
        "key",
        posexplode(split("doc.text", "\n")).alias("line_no", "line"),
    )
    first = F.min(
        struct(isnull("doc_id").alias("lacks_id"), "doc_id", "key", "line_no")
    ).alias("first")
    distinct_lines = (
        _normalise_lines(lines)
        .groupBy(xxhash64("line"))
        .agg(first, F.first("line").alias("line"))
    )
    words = _split_words(col("line"))
    nodes = _assign_node_ids(
        distinct_lines.select("first", "line", size(words).alias("n_words"))
    )
    nodes = nodes.withColumn("words", words).drop("line")
    deduped = nodes.join(
        _later_variants(_filter_candidates(nodes, likeness), likeness),
        "node",
        "left_anti",
    )
    by_document = scratch_table(
        deduped.groupBy("first.key").agg(collect_list("first.line_no").alias("firsts"))
    )

    joined = lookup_join(keyed, by_document, ["key"], ["key"]).withColumn(
        "lines", split("doc.text", "\n")
    )
    wordless_line_nos = array_compact(
        transform("lines", lambda line, line_no: when(~_has_words(line), line_no))
    )
    with_kept = joined.withColumn(
        "kept", sort_array(concat(coalesce("firsts", array()), wordless_line_nos))
    )
    return with_kept.withColumn(
        "text", array_join(transform("kept", lambda i: col("lines")[i]), "\n")
    )


def _assign_node_ids(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a scratch table, with unique ``node`` ids that use barely more bits than the row count."""
    with_ids = scratch_table(df.withColumn("node", monotonically_increasing_id()))
    partition_id = shiftright("node", 33)
    row_index = col("node").bitwiseAND((1 << 33) - 1)
    n_partitions = (with_ids.agg(F.max(partition_id)).first()[0] or 0) + 1
    return with_ids.withColumn("node", row_index * n_partitions + partition_id)


def _count_repeated_ngrams(
    lines: DataFrame,
    likeness: LineSimilarityConfig,
    count_fn: Callable[[DataFrame, DataFrame, _OccurrenceBitLayout], DataFrame],
) -> DataFrame:
    """Return partial counts (``runs``) per ``node`` of the n-grams that repeat among ``lines`` of similar length.

    ``count_fn`` receives sorted arrays of occurrences (``uses``), the most common n-grams and the bit layout. All
    occurrences of an n-gram are in the same array, unless it is one of the most common. N-grams with colliding hashes
    are treated as equal, which can only add candidates.
    """
    length = likeness.run_length(_MAX_NGRAM_LENGTH)
    n_ngrams, max_node = lines.agg(
        F.sum(col("n_words") + (length - 1)), F.max("node")
    ).first()
    n_arrays = (n_ngrams or 0) // (_NGRAM_PARTS * _NGRAMS_PER_ARRAY) + 1
    layout = _OccurrenceBitLayout((max_node or 1).bit_length(), likeness.band_reach())
    ngram = layout.run(col("hash")).alias("run")
    sampled = (
        _extract_ngrams(lines.sample(_SAMPLE_FRACTION, seed=0), length)
        .groupBy(ngram)
        .agg(F.count("*").alias("seen"))
    )
    frequent = (
        sampled.where(col("seen") >= _MIN_COMMON_SAMPLE_COUNT)
        .orderBy(desc("seen"))
        .limit(_MAX_COMMON_NGRAMS)
    )
    common = broadcast(scratch_table(frequent))

    def count_part(part: int) -> DataFrame:
        ngrams = (
            _extract_ngrams(lines, length)
            .where(col("part") == part)
            .select("*", ngram)
            .join(common, "run", "left")
        )
        # Pack occurrences before aggregating; inside the aggregation the expression would be interpreted, not compiled.
        occurrences = ngrams.select(
            "seen", layout.packed(col("run"), col("band"), col("node")).alias("use")
        )
        occurrence = col("use")
        array_id = pmod(
            F.hash(
                when(isnull("seen"), layout.run(occurrence)).otherwise(
                    layout.node(occurrence)
                )
            ),
            lit(n_arrays),
        )
        sorted_arrays = occurrences.groupBy(array_id).agg(
            sort_array(collect_list(occurrence)).alias("uses")
        )
        return scratch_table(count_fn(sorted_arrays, common, layout))

    return reduce(DataFrame.union, map(count_part, range(_NGRAM_PARTS)))


def _count_by_node(
    arrays: DataFrame, common: DataFrame, layout: _OccurrenceBitLayout
) -> DataFrame:
    """Count repeated n-grams (``runs``) per ``node``."""
    occurrences = arrays.select("uses", posexplode("uses").alias("at", "use"))
    occurrence = col("use")
    preceding, following = (get("uses", col("at") + offset) for offset in (-1, 1))
    is_repeated = layout.meet(preceding, occurrence) | layout.meet(
        occurrence, following
    )
    flagged = occurrences.select(
        layout.run(occurrence).alias("run"),
        layout.node(occurrence).alias("node"),
        is_repeated.alias("repeats"),
    )
    repeated = flagged.join(common, "run", "left").where("repeats OR seen IS NOT NULL")
    return repeated.groupBy("node").agg(F.count("*").alias("runs"))


def _count_by_bucket(
    arrays: DataFrame, common: DataFrame, layout: _OccurrenceBitLayout
) -> DataFrame:
    """Count repeated n-grams (``runs``) per ``node``, ``frequency`` and ``bucket``.

    Similar lines get the same frequency and bucket for a shared n-gram. An n-gram's posting list is split wherever the
    gap in line length is too wide for a match. N-grams with identical posting lists, such as those of a shared passage,
    form one bucket. The most common n-grams get one bucket each, and their frequency is an estimate.
    """

    def is_boundary(index: Column) -> Column:
        return coalesce(
            ~layout.meet(get("uses", index - 1), get("uses", index)), lit(True)
        )

    bounds = F.filter(sequence(lit(0), size("uses")), is_boundary)
    spans = arrays.select("uses", with_pushdown_barrier(bounds=bounds)).select(
        "*", posexplode("bounds").alias("at", "start")
    )
    postings = F.slice(
        "uses", col("start") + 1, get("bounds", col("at") + 1) - col("start")
    )
    ngram = layout.run(get("uses", col("start")))
    ngrams = spans.select(ngram.alias("run"), postings.alias("of_run")).join(
        common, "run", "left"
    )
    node_ids = transform("of_run", layout.node)
    repeated = ngrams.where("size(of_run) > 1 OR seen IS NOT NULL").select(
        coalesce((col("seen") / _SAMPLE_FRACTION).cast("bigint"), size("of_run")).alias(
            "frequency"
        ),
        when(isnull("seen"), xxhash64(node_ids)).otherwise(col("run")).alias("bucket"),
        "of_run",
    )
    occurrences = repeated.withColumn("use", explode("of_run")).withColumn(
        "node", layout.node(col("use"))
    )
    return occurrences.groupBy("node", "frequency", "bucket").agg(
        F.count("*").alias("runs")
    )


def _filter_candidates(nodes: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Drop ``nodes`` with too many unique n-grams to have a near-duplicate, and encode the ``words`` of the rest."""
    length = likeness.run_length(_MAX_NGRAM_LENGTH)
    repeated = (
        _count_repeated_ngrams(nodes, likeness, _count_by_node)
        .groupBy("node")
        .agg(F.sum("runs").alias("runs"))
    )
    # A line so short that inserting one word exceeds the edit threshold can only have exact duplicates.
    eligible = nodes.select("node", "n_words").where(
        likeness.allowed_edits(col("n_words") + 1) >= 1
    )
    has_enough_repeats = coalesce("runs", lit(0)) >= likeness.intact_runs(
        col("n_words"), length
    )
    candidate_ids = scratch_table(
        eligible.join(repeated, "node", "left").where(has_enough_repeats).select("node")
    )
    candidates = lookup_join(nodes, candidate_ids, ["node"], ["node"], "left_semi")
    return scratch_table(
        candidates.withColumn("words", transform("words", _encode_word))
    )


def _assign_ngram_buckets(
    candidates: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Assign a ``rank`` and ``buckets`` to each ``node`` that may have a match. Similar lines always share a bucket.

    This is prefix filtering: all lines sort their n-grams in the same order, rarest first. Any n-grams before the
    first shared one are missing from the other line, so their number is bounded by the allowed edits. Lines with fewer
    rare n-grams rank higher, so the original of many variants ranks highest. Buckets of frequent n-grams are also
    listed in ``crowded``.
    """
    length = likeness.run_length(_MAX_NGRAM_LENGTH)
    counts = _count_repeated_ngrams(candidates, likeness, _count_by_bucket).join(
        candidates.select("node", "n_words"), "node"
    )
    suffix_count = F.sum("runs").over(
        Window.partitionBy("node").orderBy(desc("frequency"), "bucket")
    )
    flagged = counts.withColumn(
        "is_rare", suffix_count >= likeness.intact_runs(col("n_words"), length)
    )
    frequency_score = F.sum(
        col("runs") * (1 - 1 / col("frequency")) / (col("n_words") + (length - 1))
    )
    rank = shiftleft((frequency_score * (1 << 30)).cast("bigint"), 32) + F.hash("node")
    buckets = collect_set(when(col("is_rare"), col("bucket")))
    large_buckets = collect_set(
        when(col("is_rare") & (col("frequency") > _SMALL_BUCKET_SIZE), col("bucket"))
    )
    bucketed = flagged.groupBy("node").agg(
        rank.alias("rank"), buckets.alias("buckets"), large_buckets.alias("crowded")
    )
    return scratch_table(bucketed.where(size("buckets") > 0))


def _later_variants(candidates: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Return every ``node`` except the earliest in each near-duplicate group."""
    grouped = candidates.select("node", "first").join(
        _cluster_candidates(candidates, likeness), "node"
    )
    earliest = grouped.groupBy("group").agg(min_by("node", "first").alias("node"))
    return scratch_table(grouped.join(earliest, "node", "left_anti").select("node"))


def _cluster_candidates(
    candidates: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Label each ``node`` that may have a match with its connected component, as ``group``.

    The variants of one line are spread over many leaders. Their groups are merged before generating cross-group pairs,
    because nearly all pairs between them would be redundant matches.
    """
    bucketed = _assign_ngram_buckets(candidates, likeness).join(
        _build_word_histograms(candidates), "node"
    )
    lines = scratch_table(candidates.drop("first").join(bucketed, "node"))
    leader_links = _similar(_build_leader_pairs(lines, likeness), lines, likeness)
    groups = _merge_groups(_assign_groups(lines, leader_links), leader_links)
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_rank"))
    ranked = lookup_join(groups, sizes, ["group"], ["node"], "inner")
    return _merge_groups(
        groups, _similar(_pairs_across_groups(lines, ranked, likeness), lines, likeness)
    )


def _build_word_histograms(lines: DataFrame) -> DataFrame:
    """Build each ``node``'s word histogram (``outline``): the total word count, then the count in each hash bin."""
    words = lines.select("node", explode("words").alias("word"))
    binned = words.withColumn("cell", _code_to_symbol(col("word")) % _HISTOGRAM_BINS)
    counts = ", ".join(
        f"count_if(cell = {bin_index})" for bin_index in range(_HISTOGRAM_BINS)
    )
    return binned.groupBy("node").agg(
        expr(f"array(count(*), {counts})").cast("array<int>").alias("outline")
    )


def _build_leader_pairs(lines: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Pair each ``node`` with the ``leader`` (highest-ranked member) of each of its buckets."""
    simhashes = _fingerprint_encoded_lines(
        lines.select(col("node").alias("line"), "rank", "words"), ["line", "rank"]
    )
    simhashes = scratch_table(
        simhashes.select(col("line").alias("node"), "rank", "fingerprint", "halves")
    )
    simhash_buckets = simhashes.select(
        "node", "rank", concat(likeness.buckets(col("fingerprint")), "halves")
    )
    bucketed = (
        lines.select("node", "rank", "buckets")
        .union(simhash_buckets)
        .union(_rebucket_with_random_rank(lines))
    )
    members = bucketed.select("node", "rank", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        max_by("node", "rank").alias("leader"), F.count("*").alias("count")
    )
    leaders = scratch_table(bucket_stats.where("count > 1"))
    return salted_join(
        members, leaders.drop("count"), ["bucket"], ["node"], "inner", leaders
    ).select("node", "leader")


def _rebucket_with_random_rank(lines: DataFrame) -> DataFrame:
    """Split large buckets into ``buckets`` of overlapping length ranges, with a pseudo-random ``rank`` per ``node``.

    The highest-ranked line may match nothing, for example if it concatenates common passages, which would leave the
    whole bucket to be compared pairwise. The more variants a line has, the likelier one of them is picked as leader.
    """
    band = _band(col("n_words"))
    range_keys = transform(
        "crowded",
        lambda bucket: array(xxhash64(bucket, band), xxhash64(bucket, band + 1)),
    )
    return lines.select(
        "node", xxhash64("node").alias("rank"), flatten(range_keys).alias("buckets")
    )


def _assign_groups(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Set each ``node``'s ``group`` to its linked leader with the highest in-degree, which may be the node itself."""
    in_degrees = scratch_table(links.groupBy("b").count())
    candidates = lookup_join(links, in_degrees, ["b"], ["a"], "inner", in_degrees)
    self_links = lines.selectExpr("node AS a", "node AS b", "0 AS count")
    candidates = candidates.unionByName(
        in_degrees.withColumn("a", col("b"))
    ).unionByName(self_links)
    best = candidates.groupBy("a").agg(F.max(struct("count", "b")).alias("best"))
    return scratch_table(best.select("a", "best.b").toDF("node", "group"))


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge groups connected by at least one of ``links`` and return each ``node`` with its new ``group``."""
    for side, other_side in (("a", "b"), ("b", "a")):
        with_group = lookup_join(
            links, groups.withColumnRenamed("node", side), [side], [other_side], "inner"
        )
        links = with_group.select(col("group").alias(side), other_side)
    group_links = links.where("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    components = connected_components(group_links.distinct(), in_python=False).toDF(
        "group", "component"
    )
    with_component = lookup_join(groups, components, ["group"], ["node"])
    return scratch_table(
        with_component.select("node", coalesce("component", "group").alias("group"))
    )


def _pairs_across_groups(
    lines: DataFrame, groups: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Return candidate pairs covering all similar lines in different groups. A line with no leader is its own group."""
    defaults = {
        "group": coalesce("group", "node"),
        "group_rank": coalesce("group_rank", lit(0)),
    }
    with_group = scratch_table(
        lines.select("node", "buckets")
        .join(groups, "node", "left")
        .withColumns(defaults)
    )
    members = with_group.select(
        "node", "group", "group_rank", explode("buckets").alias("bucket")
    )
    group_counts = members.groupBy("bucket", "group").agg(F.count("*").alias("lines"))
    bucket_stats = group_counts.groupBy("bucket").agg(
        F.sum("lines").alias("count"),
        max_by("group", shiftleft("lines", 32) + F.hash("group")).alias("majority"),
        (F.sum("lines") - F.max("lines")).alias("outsiders"),
    )
    mixed_buckets = scratch_table(bucket_stats.where("outsiders > 0"))
    mixed_members = scratch_table(
        salted_join(
            members, mixed_buckets, ["bucket"], ["node"], "inner", mixed_buckets
        )
    )
    is_small = col("outsiders") <= _SMALL_BUCKET_SIZE**2 / col("count")
    small_buckets = mixed_members.where(is_small)
    large_buckets = mixed_members.where(~is_small)
    minority = small_buckets.where("group != majority").selectExpr(
        "bucket", "node AS other", "group AS other_group"
    )
    joined = small_buckets.join(minority, "bucket").where(
        "group = majority OR group < other_group"
    )
    pairs = joined.select(least("node", "other"), greatest("node", "other"))
    if large_buckets.isEmpty():
        return pairs

    # The word overlap of similar lines is at least `similarity` times the length of the longer line.
    word_counts = _count_words_by_scope(large_buckets, lines)
    return pairs.union(
        overlap_candidates(
            word_counts, likeness.similarity, of_larger=True, join=salted_join
        )
    )


def _count_words_by_scope(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each member's words (``token``) and their counts (``weight``) for every ``scope`` it is searched in.

    Buckets with the same majority group form one scope. Each line is exploded once, however many scopes it is in.
    """
    member_cols = ["node", "group", "group_rank"]
    scopes = scratch_table(
        members.select(*member_cols, col("majority").alias("scope")).distinct()
    )
    nodes = (
        scopes.select(*member_cols)
        .distinct()
        .join(lines.selectExpr("node", "n_words AS size", "words"), "node")
    )
    words = nodes.withColumn("word", explode("words"))
    tokens = words.groupBy(
        *member_cols, "size", _code_to_symbol(col("word")).alias("token")
    ).agg(F.count("*").alias("weight"))
    return scratch_table(tokens.join(scopes.select("node", "scope"), "node"))


def _similar(
    pairs: DataFrame, lines: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` that meet the similarity threshold, as ``(a, b)``.

    Words are joined only for pairs with close histograms. An edit changes at most two histogram entries, each by one.
    """

    def is_histogram_close(left: Column, right: Column) -> Column:
        max_edits = floor(likeness.allowed_edits(greatest(left[0], right[0])))
        l1_distance = sum(
            F.abs(get(left, i) - get(right, i)) for i in range(_HISTOGRAM_BINS + 1)
        )
        return (F.abs(left[0] - right[0]) <= max_edits) & (l1_distance <= 2 * max_edits)

    def is_similar(left: Column, right: Column) -> Column:
        max_len = greatest(size(left), size(right))
        max_edits = likeness.allowed_edits(max_len)
        n_aligned = size(F.filter(left, lambda word, i: word == get(right, i)))
        # Binding the texts to a lambda argument evaluates each once, however often it is referenced.
        texts = array(
            array(_encode_words_as_chars(left), _encode_words_as_chars(right))
        )
        is_match = exists(
            texts, lambda pair: _is_within_edit_distance(pair[0], pair[1], max_edits)
        )
        n_missing = size(
            array_except(
                transform(left, _code_to_symbol), transform(right, _code_to_symbol)
            )
        )
        return (
            when(max_len - n_aligned <= max_edits, True)
            .when(n_missing > max_edits, False)
            .otherwise(is_match)
        )

    pairs = scratch_table(pairs.toDF("a", "b").where("a != b").distinct())
    for column, predicate in (("outline", is_histogram_close), ("words", is_similar)):
        pairs = verify_distinct_pairs(
            pairs,
            lines.select("node", col(column).alias("content")),
            predicate,
            salted_join,
        )
    return pairs


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return whether the edit distance is at most ``max_edits``.

    Levenshtein cost grows with the product of the lengths, so long texts are first compared in chunks, forwards and
    backwards. Either sum is an upper bound, which accepts most near-duplicates early. The number of characters missing
    from the other text is a lower bound, which rejects most texts that only share a passage.
    """

    def match_chunks(*texts: Column) -> Column:
        chunks = (
            regexp_extract_all(text, lit(f".{{1,{_WORDS_PER_CHUNK}}}"), 0)
            for text in texts
        )
        distances = zip_with(
            *chunks, lambda a, b: levenshtein(nvl(a, lit("")), nvl(b, lit("")))
        )
        return (
            aggregate(distances, lit(0), lambda acc, distance: acc + distance)
            <= max_edits
        )

    def count_missing(text: Column, other: Column) -> Column:
        return F.length(call_function("translate", text, other, lit("")))

    is_long = F.length(left) > _WORDS_PER_CHUNK
    return (
        when(F.abs(F.length(left) - F.length(right)) > max_edits, False)
        .when(
            (count_missing(left, right) > max_edits)
            | (count_missing(right, left) > max_edits),
            False,
        )
        .when(
            is_long
            & (match_chunks(left, right) | match_chunks(reverse(left), reverse(right))),
            True,
        )
        .otherwise(levenshtein(left, right) <= max_edits)
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Encode ``words`` as a string with one code point per word, so ``levenshtein`` counts word-level edits."""
    codes = transform(
        words, lambda word: lpad(F.hex(0x10000 + _code_to_symbol(word)), 8, "0")
    )
    return decode(unhex(array_join(codes, "")), "UTF-32")
