"""Fuzzy matching of short texts, such as addresses, against a large corpus.

Similarity is the Jaccard index of two texts' character trigram sets. Exact matches are resolved by an equi-join.
Other candidates come from prefix filtering (Xiao et al., 2008): with trigrams sorted by ascending frequency, the
overlap of two texts is bounded by the trigrams each has remaining at their second shared one. Each text is therefore
indexed only by pairs of its rarest trigrams, each with the maximum match size it allows, so common substrings such as
a shared street name generate no candidates. There are no false negatives. Only one match is needed, so each text is
first compared with one candidate per posting list, and with the rest only if that finds no match.

Posting lists grow with the corpus, so the number of candidate pairs is superlinear. The unfiltered pairs are never
shuffled or materialised: a trigram bitmap per text (Sandes et al., 2020) prunes dissimilar pairs within the join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    floor,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rentloom.functions.cards import lower_ascii
from rentloom.functions.common import with_pushdown_barrier
from rentloom.operators.joins import lookup_join, salted_join
from rentloom.session import checkpoint, run_concurrently, scratch_table

# Prevents floating-point error from dropping matches that are exactly at the threshold.
_TOLERANCE = 1e-6

_BITMAP_COLUMNS = ("low_bits", "high_bits")
_MATCH_BITMAP_COLUMNS = tuple(f"match_{name}" for name in _BITMAP_COLUMNS)


def find_similar_texts(
    texts: DataFrame, corpus: DataFrame, threshold: float
) -> DataFrame:
    """Return one row per distinct ``text`` that has a ``match`` in the corpus, with their exact ``similarity``.

    Both inputs have a single ``text`` column, which is compared ignoring ASCII case. The match scores at or above
    ``threshold``, but is not necessarily the best one.
    """
    spark = texts.sparkSession
    texts, corpus = run_concurrently(
        spark,
        partial(_build_trigram_profiles, texts),
        partial(_build_trigram_profiles, corpus),
    )
    exact_lookup = corpus.groupBy("lowered").agg(F.min("text").alias("match"))
    exact_matches = texts.join(exact_lookup, "lowered").select(
        "text", "match", lit(1.0).alias("similarity")
    )

    trigram_counts = checkpoint(
        corpus.select(explode("trigrams").alias("trigram")).groupBy("trigram").count()
    )
    within_size_bound = (
        col("size") * threshold <= corpus.agg(F.max("size")).scalar() + _TOLERANCE
    )
    unmatched_texts = texts.where(within_size_bound).join(
        corpus, "lowered", "left_anti"
    )
    query_keys = _build_prefix_pair_keys(
        _rank_trigrams(unmatched_texts, trigram_counts), threshold
    )
    corpus_index = _build_prefix_pair_keys(
        _rank_trigrams(corpus, trigram_counts), threshold
    )
    corpus_index = corpus_index.toDF(
        "key", "match_id", "match_size", "match_largest", *_MATCH_BITMAP_COLUMNS
    )

    # A posting list holds the texts of one key and size. Probe it only if its top candidate passes the size filter.
    priority = shiftleft("match_largest", 40) + shiftright("match_id", 24)
    posting_heads = corpus_index.groupBy("key", "match_size").agg(
        F.max("match_largest").alias("match_largest"),
        max_by("match_id", priority).alias("match_id"),
    )
    size_in_range = col("match_size").between(
        col("size") * threshold - _TOLERANCE, col("largest")
    )
    probes = query_keys.join(posting_heads.hint("merge"), "key").where(
        size_in_range & (col("size") <= col("match_largest"))
    )
    probes = scratch_table(probes.select("key", "match_size", "id", "match_id"))
    signatures = texts.select("id", "size", *_BITMAP_COLUMNS)
    match_signatures = corpus.select("id", "size", *_BITMAP_COLUMNS).toDF(
        "match_id", "match_size", *_MATCH_BITMAP_COLUMNS
    )
    head_candidates = (
        probes.join(signatures, "id").select("match_id", *signatures.columns).distinct()
    )
    initial_pairs = salted_join(
        head_candidates,
        match_signatures,
        ["match_id"],
        ["id"],
        "inner",
        probes.groupBy("match_id").count(),
    )
    initial_pairs = scratch_table(
        initial_pairs.where(_passes_bitmap_filter(threshold)).select("id", "match_id")
    )
    initial_matches = checkpoint(_best_matches(initial_pairs, texts, corpus, threshold))

    unmatched_probes = probes.drop("match_id").join(
        signatures.join(initial_matches, "id", "left_anti"), "id"
    )
    candidate_pairs = unmatched_probes.join(
        corpus_index.hint("merge"), ["key", "match_size"]
    ).where("size <= match_largest")
    filtered_pairs = (
        candidate_pairs.where(_passes_bitmap_filter(threshold))
        .select("id", "match_id")
        .distinct()
    )
    remaining_pairs = filtered_pairs.join(
        initial_pairs, ["id", "match_id"], "left_anti"
    )
    return exact_matches.union(
        initial_matches.union(
            _best_matches(checkpoint(remaining_pairs), texts, corpus, threshold)
        ).drop("id")
    )


def _build_trigram_profiles(texts: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``id``, ``lowered`` form, ``trigrams``, set ``size`` and bitmap."""
    bitmap_exprs = {
        name: expr(
            f"aggregate(bits, 0L, (seen, bit) -> seen | if(bit div 64 = {word_index}, shiftleft(1L, bit & 63), 0L))"
        )
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    }
    return checkpoint(
        texts.where(length("text") >= 3)
        .distinct()
        .withColumns({"id": xxhash64("text"), "lowered": lower_ascii(col("text"))})
        .withColumn(
            "trigrams",
            array_distinct(regexp_extract_all("lowered", lit("(?s)(?=(...))."), 1)),
        )
        .withColumns(
            {
                "size": size("trigrams"),
                "bits": expr("transform(trigrams, part -> hash(part) & 127)"),
            }
        )
        .withColumns(bitmap_exprs)
        .drop("bits")
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Build a filter with no false negatives: each differing bit implies a trigram found in only one text."""
    hamming_distance = sum(
        bit_count(col(left).bitwiseXOR(col(right)))
        for left, right in zip(_BITMAP_COLUMNS, _MATCH_BITMAP_COLUMNS)
    )
    return (
        hamming_distance
        <= (col("size") + col("match_size")) * ((1 - threshold) / (1 + threshold))
        + _TOLERANCE
    )


def _rank_trigrams(profiles: DataFrame, trigram_counts: DataFrame) -> DataFrame:
    """Return each text's ``id``, ``size`` and bitmap, with its trigrams ``ranked`` by ascending corpus frequency.

    Trigrams missing from the corpus are dropped. An empty-string sentinel is appended to act as the second trigram
    for texts that share only one.
    """
    signature_columns = ["id", "size", *_BITMAP_COLUMNS]
    text_trigrams = profiles.select(
        *signature_columns, explode("trigrams").alias("trigram")
    )
    sorted_trigrams = array_append(
        sort_array(collect_list(struct("count", "trigram")))["trigram"], ""
    )
    known_trigrams = lookup_join(
        text_trigrams, trigram_counts, ["trigram"], ["id"], "inner"
    )
    return checkpoint(
        known_trigrams.groupBy(*signature_columns).agg(sorted_trigrams.alias("ranked"))
    )


def _build_prefix_pair_keys(ranked_profiles: DataFrame, threshold: float) -> DataFrame:
    """Build a join ``key`` for each pair of trigrams that could be the first two a text shares with a match.

    Each row also has the text's ``id``, ``size`` and bitmap, and the maximum size of such a match in ``largest``.
    """
    max_overlap = size("ranked") - col("place")
    max_match_size = floor(
        max_overlap * (1 + threshold) / threshold - col("size") + _TOLERANCE
    )
    return (
        ranked_profiles.select("*", posexplode("ranked").alias("place", "second"))
        .withColumn("largest", max_match_size)
        .where(col("largest") >= col("size") * threshold - _TOLERANCE)
        .withColumn("first", explode(F.slice("ranked", 1, col("place"))))
        .select(
            xxhash64("first", "second").alias("key"),
            "id",
            "size",
            "largest",
            *_BITMAP_COLUMNS,
        )
    )


def _best_matches(
    pairs: DataFrame, texts: DataFrame, corpus: DataFrame, threshold: float
) -> DataFrame:
    match_profiles = corpus.select("id", "text", "trigrams").toDF(
        "match_id", "match", "match_trigrams"
    )
    pairs = lookup_join(pairs, match_profiles, ["match_id"], ["id"])
    pairs = lookup_join(
        pairs, texts.select("id", "text", "trigrams"), ["id"], ["match_id"]
    )
    return (
        pairs.select(
            "*",
            with_pushdown_barrier(
                shared=size(array_intersect("trigrams", "match_trigrams"))
            ),
        )
        .withColumn(
            "similarity",
            col("shared") / (size("trigrams") + size("match_trigrams") - col("shared")),
        )
        .where(col("similarity") >= threshold)
        .groupBy("id", "text")
        .agg(F.max(struct("similarity", "match")).alias("best"))
        .select("id", "text", "best.match", "best.similarity")
    )
