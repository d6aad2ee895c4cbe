"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    col,
    collect_list,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    udf,
    xxhash64,
)

from rentloom.llm import lines as line_search
from rentloom.llm.lines import (
    LineSimilarityConfig,
    _encode_word,
    dedupe_lines,
    drop_repeated_lines,
    fingerprint_lines,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    edit_distance,
    apply_random_edits,
    reference_connected_components,
    random_words,
    table,
)
from tests.support import get_physical_plan, collect_sorted_rows


def compute_buckets(spark, lines, config, with_halves=True):
    fingerprints_df = fingerprint_lines(
        table(spark, enumerate(map(" ".join, lines)), "number int, line string")
    )
    buckets = concat(
        config.buckets(fingerprints_df.fingerprint),
        *(["halves"] if with_halves else []),
    )
    return [
        set(keys)
        for _, keys in sorted(fingerprints_df.select("number", buckets).collect())
    ]


def make_nodes(spark, lines):
    lines_df = table(spark, enumerate(lines), "node bigint, words array<string>")
    return lines_df.select(
        "node",
        transform("words", _encode_word).alias("words"),
        size("words").alias("n_words"),
    )


def word_hash():
    return xxhash64(_encode_word(col("word")))


def test_fingerprints_within_max_hamming_distance_share_a_bucket(spark):
    bit_positions_df = table(spark, combinations(range(64), 3), "a int, b int, c int")
    flipped = expr("~(shiftleft(1L, a) | shiftleft(1L, b) | shiftleft(1L, c))")
    assert bit_positions_df.where(
        ~arrays_overlap(*map(LineSimilarityConfig().buckets, (expr("-1L"), flipped)))
    ).isEmpty()


def test_fingerprint_bits_are_weighted_majority_of_word_hash_bits(spark):
    words = sorted(set(random_words(random.Random(8), 2000)))
    hashes = dict(
        table(spark, zip(words), "word string").select("word", word_hash()).collect()
    )
    lines_df = table(
        spark,
        ((count, " ".join(words[:count])) for count in (1, 2, 50, 2000)),
        "count int, line string",
    )
    for count, _, _, fingerprint, _ in fingerprint_lines(lines_df).collect():
        for bit in range(64):
            weighted_sum = sum(
                min(len(word) - 2, 6) * (1 if hashes[word] >> bit & 1 else -1)
                for word in words[:count]
            )
            assert fingerprint >> bit & 1 == (weighted_sum >= 0)


def test_fingerprint_sums_can_overflow_with_ansi_mode_enabled(spark):
    words_df = (
        spark.range(3000)
        .selectExpr("concat('longword', id) AS word")
        .where(word_hash() < 0)
    )
    lines_df = words_df.agg(array_join(collect_list("word"), " ").alias("line"))
    assert [row.n_words > 1000 for row in fingerprint_lines(lines_df).collect()] == [
        True
    ]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_fingerprint_buckets_match_most_edited_paragraphs_without_false_positives(
    spark,
):
    rng = random.Random(1)
    originals = [random_words(rng, 80) for _ in range(300)]
    lines = originals + [apply_random_edits(rng, words, 1) for words in originals]
    buckets = compute_buckets(spark, lines, LineSimilarityConfig(), with_halves=False)
    assert sum(
        bool(a & b) for a, b in zip(buckets, buckets[300:])
    ) / 300 == pytest.approx(0.81, abs=0.05)
    assert not any(a & b for a, b in combinations(buckets[:300], 2))


def test_lines_of_eight_or_more_words_share_a_bucket_after_one_edit(spark):
    rng = random.Random(4)
    originals = [random_words(rng, 8 + i % 12) for i in range(600)]
    buckets = compute_buckets(
        spark,
        originals + [apply_random_edits(rng, words, 1) for words in originals],
        LineSimilarityConfig(),
    )
    assert all(a & b for a, b in zip(buckets, buckets[600:]))


@pytest.mark.parametrize(
    "likeness",
    [LineSimilarityConfig(), LineSimilarityConfig(0.9, max_distance=7, blocks=8)],
)
def test_keeps_first_line_of_each_connected_component(spark, no_broadcasts, likeness):
    rng = random.Random(2)
    original = random_words(rng, 30)
    template = random_words(rng, 20)
    chain = [random_words(rng, 30)]
    for _ in range(20):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    shuffled = [rng.sample(template, 20) for _ in range(15)]
    lines = [
        *chain,
        *shuffled,
        *(apply_random_edits(rng, words, 1) for words in shuffled),
        *(random_words(rng, 10) for _ in range(19)),
    ]
    lines += [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 4, 8]))
        for _ in range(80)
    ]
    rng.shuffle(lines)

    def is_similar(a, b):
        max_edits = round(
            (1 - likeness.similarity) * max(len(lines[a]), len(lines[b])), 6
        )
        return edit_distance(lines[a], lines[b]) <= max_edits

    line_ids = range(len(lines))
    components = reference_connected_components(
        line_ids, (pair for pair in combinations(line_ids, 2) if is_similar(*pair))
    )

    def build_text(selected_ids):
        return "\n".join(" ".join(lines[line_id]) for line_id in selected_ids)

    line_ids_by_doc = [line_ids[start : start + 5] for start in line_ids[::5]]
    retained_ids_by_doc = [
        [line_id for line_id in doc_line_ids if components[line_id] == line_id]
        for doc_line_ids in line_ids_by_doc
    ]
    result_df = dedupe_lines(
        documents(spark, enumerate(map(build_text, line_ids_by_doc))), likeness
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, 5, 5 - len(retained_ids), build_text(retained_ids))
        for doc_id, retained_ids in enumerate(retained_ids_by_doc)
    ]


@pytest.mark.parametrize("similarity", [0.8, 0.6])
def test_detects_scattered_edits_up_to_similarity_threshold(spark, similarity):
    # Synthetic data: lines of random words, with an edit every few words.
    rng, lines = random.Random(5), []
    for n_words in (5, 6, 9, 10, 14, 15, 20, 31, 40):
        for replacement_length, extra_edits in product((0, 1), (0, 1)):
            original = random_words(rng, n_words)
            n_edits = int(round((1 - similarity) * n_words, 6)) + extra_edits
            variant = list(original)
            for edit_index in reversed(range(n_edits)):
                position = (2 * edit_index + 1) * n_words // (2 * n_edits)
                variant[position : position + 1] = random_words(rng, replacement_length)
            lines += [original, variant]
    passage = random_words(rng, 16)
    vocabulary = random_words(rng, 4)
    lines += [
        random_words(rng, rng.randint(0, 8))
        + passage
        + random_words(rng, rng.randint(0, 8))
        for _ in range(40)
    ]
    lines += [rng.choices(vocabulary, k=rng.randint(3, 12)) for _ in range(80)]
    rng.shuffle(lines)

    def is_similar(a, b):
        return edit_distance(lines[a], lines[b]) <= round(
            (1 - similarity) * max(len(lines[a]), len(lines[b])), 6
        )

    line_ids = range(len(lines))
    components = reference_connected_components(
        line_ids, (pair for pair in combinations(line_ids, 2) if is_similar(*pair))
    )
    result_df = dedupe_lines(
        documents(spark, enumerate(map(" ".join, lines))),
        LineSimilarityConfig(similarity),
    )
    assert {row.doc_id for row in result_df.collect() if not row.n_removed} == set(
        components.values()
    )


def test_avoids_all_pairs_for_variants_of_one_line(spark, monkeypatch):
    # Synthetic data: variants of one line, many of which share an edit.
    rng = random.Random(6)
    edge_counts = []
    original_connected_components = line_search.connected_components
    original = random_words(rng, 30)
    replacements = random_words(rng, 2)
    lines = [original]
    for _ in range(2000):
        edit_positions = rng.sample(range(30), rng.randint(1, 5))
        lines.append(
            [
                rng.choice(replacements) if position in edit_positions else word
                for position, word in enumerate(original)
            ]
        )

    def spy_connected_components(edges, **kwargs):
        edge_counts.append(edges.count())
        return original_connected_components(edges, **kwargs)

    monkeypatch.setattr(line_search, "connected_components", spy_connected_components)
    result_df = dedupe_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert [row.doc_id for row in result_df.collect() if not row.n_removed] == [0]
    assert sum(edge_counts) <= 2 * len(lines)


def test_avoids_all_pairs_for_variants_with_different_representatives(
    spark, monkeypatch
):
    # Synthetic data: six revisions of one line, each a few edits from the previous one, and many variants of each.
    rng = random.Random(13)
    row_counts = {"pairs": 0, "links": 0}
    original_pairs_across_groups = line_search._pairs_across_groups
    original_connected_components = line_search.connected_components
    revisions = [random_words(rng, 40)]
    for _ in range(5):
        revisions.append(apply_random_edits(rng, revisions[-1], 4))
    lines = revisions + [
        apply_random_edits(rng, words, rng.randint(1, 2))
        for words in revisions
        for _ in range(150)
    ]

    def spy_pairs_across_groups(*args):
        pairs_df = original_pairs_across_groups(*args)
        row_counts["pairs"] += pairs_df.count()
        return pairs_df

    def spy_connected_components(edges, **kwargs):
        row_counts["links"] += edges.count()
        return original_connected_components(edges, **kwargs)

    monkeypatch.setattr(line_search, "_pairs_across_groups", spy_pairs_across_groups)
    monkeypatch.setattr(line_search, "connected_components", spy_connected_components)
    result_df = dedupe_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert [row.doc_id for row in result_df.collect() if not row.n_removed] == [0]
    assert max(row_counts.values()) <= len(lines), row_counts


def test_avoids_all_pairs_when_bucket_representative_is_dissimilar(spark, monkeypatch):
    # Synthetic data: a template of short words between serial numbers, which dominate the fingerprint. The first
    # line contains only the template's n-grams, so it ranks highest, but it is not similar to any other line.
    rng = random.Random(15)
    comparison_counts = []
    original_similar = line_search._similar
    template = [f"w{i}" for i in range(40)]

    def make_serial_numbers():
        return [f"{rng.getrandbits(48):012x}" for _ in range(rng.randint(2, 4))]

    def spy_similar(pairs_df, *args):
        comparison_counts.append(pairs_df.distinct().count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(line_search, "_similar", spy_similar)
    lines = [
        template + template[:15],
        *(make_serial_numbers() + template + make_serial_numbers() for _ in range(200)),
    ]
    result_df = dedupe_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert sorted(row.doc_id for row in result_df.collect() if not row.n_removed) == [
        0,
        1,
    ]
    assert sum(comparison_counts) <= 5 * len(lines)


def test_materialises_encoded_words_only_for_candidates(spark, monkeypatch):
    # Synthetic data: unrelated lines, plus a variant of the first.
    rng = random.Random(14)
    encoded_row_counts = []
    original_scratch_table = line_search.scratch_table
    lines = [random_words(rng, 30) for _ in range(100)]

    def spy_scratch_table(df):
        materialised_df = original_scratch_table(df)
        if ("words", "array<int>") in materialised_df.dtypes:
            encoded_row_counts.append(materialised_df.count())
        return materialised_df

    monkeypatch.setattr(line_search, "scratch_table", spy_scratch_table)
    monkeypatch.setattr(
        line_search,
        "_later_variants",
        lambda candidates_df, _: candidates_df.select("node").limit(0),
    )
    dedupe_lines(
        documents(
            spark,
            enumerate(map(" ".join, [*lines, apply_random_edits(rng, lines[0], 1)])),
        )
    )
    assert encoded_row_counts == [2]


def test_normalisation_preserves_words_across_unicode_scripts(spark):
    # Synthetic data: each character between letters, next to spaces and at both ends, plus a long mixed-script line.
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "{0}a{0}B {0} c{0}{0}  d {0}".format(character) for character in characters
    ] + [" aя٣" * 50_000]
    lines_df = table(spark, zip(texts, texts), "line string, written string")
    words = regexp_extract_all(lower("written"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    assert line_search._normalise_lines(lines_df).where(
        col("line") == array_join(words, " ")
    ).count() == len(texts)


def test_coincidental_short_ngram_matches_produce_no_candidates(spark, monkeypatch):
    # Synthetic data: the vocabulary is so small that most trigrams repeat, as they would in a large corpus.
    rng, candidate_counts = random.Random(7), []
    vocabulary = random_words(rng, 25)
    lines = [" ".join(rng.choices(vocabulary, k=100)) for _ in range(200)]

    def record_candidate_count(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return candidates_df.select("node").limit(0)

    monkeypatch.setattr(line_search, "_later_variants", record_candidate_count)
    dedupe_lines(documents(spark, enumerate(lines)))
    assert candidate_counts == [0]


def test_candidates_must_share_ngrams_with_lines_of_similar_length(spark):
    # Synthetic data: pairs with the maximum allowed length difference, followed by lines and their excerpts.
    rng = random.Random(9)
    originals = [
        random_words(rng, n_words) for n_words in (*range(5, 130), 1000, 3000, 5000)
    ]
    similar_lines = originals + [words[len(words) // 5 :] for words in originals]
    excerpt_sources = [random_words(rng, 100) for _ in range(20)]
    lines = (
        similar_lines + excerpt_sources + [words[20:70] for words in excerpt_sources]
    )
    candidates_df = line_search._filter_candidates(
        make_nodes(spark, lines), LineSimilarityConfig()
    )
    assert sorted(row.node for row in candidates_df.collect()) == list(
        range(len(similar_lines))
    )


def test_coincidental_short_ngram_matches_produce_no_buckets(spark):
    # Synthetic data: the vocabulary is so small that most trigrams repeat, as they would in a large corpus.
    rng = random.Random(10)
    vocabulary = random_words(rng, 25)
    lines = [rng.choices(vocabulary, k=100) for _ in range(200)]
    bucketed_df = line_search._assign_ngram_buckets(
        make_nodes(spark, [*lines, apply_random_edits(rng, lines[0], 15)]),
        LineSimilarityConfig(),
    )
    assert sorted(row.node for row in bucketed_df.collect()) == [0, 200]


def test_words_are_not_duplicated_per_oversized_bucket(spark, monkeypatch):
    # Synthetic data: each line repeats eight common words 30 times and falls in each word's oversized bucket.
    rng = random.Random(11)
    row_counts = []
    original_overlap_candidates = line_search.overlap_candidates
    vocabulary = random_words(rng, 40)
    base_lines = [rng.sample(vocabulary, 8) for _ in range(200)]
    base_lines += [apply_random_edits(rng, words, 1) for words in base_lines[:50]]
    lines_df = make_nodes(
        spark, [[word for word in words for _ in range(30)] for words in base_lines]
    )

    def spy_overlap_candidates(postings_df, *args, **kwargs):
        row_counts.append(postings_df.count())
        return original_overlap_candidates(postings_df, *args, **kwargs)

    monkeypatch.setattr(line_search, "overlap_candidates", spy_overlap_candidates)
    groups_df = table(spark, [], "node bigint, group bigint, group_rank bigint")
    bucketed_df = lines_df.withColumn("buckets", array_distinct("words"))
    pairs = set(
        collect_sorted_rows(
            line_search._pairs_across_groups(
                bucketed_df, groups_df, LineSimilarityConfig()
            )
        )
    )
    assert pairs >= {
        (a, b)
        for a, b in combinations(range(len(base_lines)), 2)
        if edit_distance(base_lines[a], base_lines[b]) <= 1
    }
    assert 0 < sum(row_counts) <= 30 * sum(map(len, base_lines))


def test_bucket_dominated_by_one_group_is_paired_without_overlap_search(
    spark, monkeypatch
):
    # Synthetic data: all lines share a bucket, which holds a group of 40, a group of two and a singleton.
    rng = random.Random(12)
    group_ids = [0, *[1] * 40, 41, 41]
    lines_df = make_nodes(spark, [random_words(rng, 20) for _ in group_ids]).withColumn(
        "buckets", array(lit(7))
    )
    group_rows = [(node, group, group) for node, group in enumerate(group_ids) if node]
    groups_df = table(spark, group_rows, "node bigint, group bigint, group_rank bigint")
    monkeypatch.setattr(
        line_search,
        "overlap_candidates",
        lambda *_, **__: pytest.fail("The words were searched."),
    )
    pairs = collect_sorted_rows(
        line_search._pairs_across_groups(lines_df, groups_df, LineSimilarityConfig())
    )
    assert pairs == [
        (a, b)
        for a, b in combinations(range(len(group_ids)), 2)
        if group_ids[a] != group_ids[b]
    ]


def test_search_scans_input_once_even_with_duplicate_rows(spark):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda text: read_count.add(1) or text, "string", useArrow=False
    ).asNondeterministic()
    rows = [(1, "one\ntwo"), (1, "one\ntwo"), (2, "two\nthree")]
    result_df = dedupe_lines(
        documents(spark, rows).withColumn("text", count_reads_udf("text"))
    )
    assert read_count.value == len(rows)
    assert collect_sorted_rows(result_df) == [
        (1, 2, 0, "one\ntwo"),
        (1, 2, 0, "one\ntwo"),
        (2, 2, 1, "three"),
    ]


def test_handles_edge_case_rows(spark):
    words = random_words(random.Random(3), 150_000)
    many_lines = "\n".join(f"line {i}" for i in range(30_000))
    long_line = " ".join(words)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "HELLO world\nmine"),
        (10, "Hello, World!\r\n\n* * *\nhello world\n* * *"),
    ]
    rows += [(11, "hello  world"), (12, "twice"), (12, "twice"), (13, many_lines)]
    rows += [(14, long_line), (15, long_line[:-1])]
    unchanged = [
        (doc_id, text) for doc_id, text in rows if doc_id not in (None, 10, 11, 15)
    ]
    changed = [(None, 2, 1, "mine"), (10, 5, 1, "Hello, World!\r\n\n* * *\n* * *")]
    expected = [
        (doc_id, 0 if text is None else text.count("\n") + 1, 0, text)
        for doc_id, text in unchanged
    ]

    result_df = dedupe_lines(documents(spark, rows))
    assert not re.search("EvalPython|Arrow|Pandas", get_physical_plan(result_df))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        [*expected, *changed, (11, 1, 1, ""), (15, 1, 1, "")]
    )
    expected_docs_df = documents(
        spark, unchanged + [(doc_id, text) for doc_id, _, _, text in changed]
    )
    assert collect_sorted_rows(
        drop_repeated_lines(documents(spark, rows))
    ) == collect_sorted_rows(expected_docs_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(dedupe_lines(documents(spark, []))) == []
