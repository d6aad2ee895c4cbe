"""Tests for address parsing and fuzzy matching. All addresses are synthetic test data."""

import random
import re
import string

import pytest

from rentloom.operators import similarity
from rentloom.operators.similarity import find_similar_texts
from rentloom.plans.extract.addresses import (
    match_unlocated_addresses,
    standardise_addresses,
)
from rentloom.plans.extract.sql import CARDS_CTE, PRIMARY_CTE
from tests.builders import card, primary_body, response
from tests.support import collect_sorted_rows, fetch_sql_rows


def trigrams(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return {lowered[start : start + 3] for start in range(len(text) - 2)}


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right) if left and right else 0.0


def assert_valid_matches(matches, texts, corpus):
    corpus = {text: trigrams(text) for text in corpus}
    ngrams = {text: trigrams(text) for text in texts}
    matchable = {
        text
        for text in texts
        if any(
            jaccard_similarity(ngrams[text], other) >= 0.7 for other in corpus.values()
        )
    }
    assert len({row[0] for row in matches}) == len(matches) == len(matchable) > 0
    for text, match, score in matches:
        assert score == jaccard_similarity(ngrams[text], corpus[match]) >= 0.7


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_unlocated_address_matches_agree_with_brute_force(spark, request, data):
    location = request.getfixturevalue(data)
    unlocated_sql = f"""WITH {CARDS_CTE}, {PRIMARY_CTE}
        SELECT DISTINCT address FROM cards ANTI JOIN primary_locations USING (request) WHERE address IS NOT NULL"""
    texts = [row[0] for row in fetch_sql_rows(unlocated_sql, location)]
    corpus = [
        row[0]
        for row in fetch_sql_rows("SELECT address FROM stored_properties", location)
    ]
    assert_valid_matches(
        collect_sorted_rows(match_unlocated_addresses(spark, location)), texts, corpus
    )


def test_matching_handles_many_near_duplicates_and_edge_cases(spark, no_broadcasts):
    rng = random.Random(3)

    def random_word(length):
        return "".join(rng.choices(string.ascii_lowercase, k=length))

    suffix = random_word(60)
    near_duplicates = [f"{random_word(16)} {suffix}" for _ in range(1500)]
    edge_cases = ["", "ab", "abc", "aaaaaa", "É🏡x", "abcde", random_word(2500)]
    texts = (
        [text[1:] for text in near_duplicates[:100]]
        + [f"{random_word(16)} {suffix}"]
        + [*edge_cases[:5], "é🏡x", "ABCDEF", edge_cases[6][:-99]]
    )
    texts.append("aaa")
    dfs = (
        spark.createDataFrame([*group, None], "string").toDF("text")
        for group in (texts, near_duplicates + edge_cases)
    )
    matches = collect_sorted_rows(find_similar_texts(*dfs, 0.7))
    assert_valid_matches(matches, texts, near_duplicates + edge_cases)
    assert {"abc", "aaaaaa", "É🏡x", edge_cases[6][:-99]} <= {row[0] for row in matches}


def test_same_street_addresses_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(5)
    candidate_counts = []
    original_best_matches = similarity._best_matches

    def make_addresses(count):
        names = (
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(9, 12)))
            for _ in range(count)
        )
        return spark.createDataFrame(
            [f"{name} House, Elm Road, Ashby, AB1" for name in names], "string"
        ).toDF("text")

    def best_matches_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_best_matches(pairs_df, *args)

    monkeypatch.setattr(similarity, "_best_matches", best_matches_spy)
    for count in (500, 2000):
        candidate_counts.clear()
        find_similar_texts(make_addresses(count), make_addresses(count), 0.7)
        assert sum(candidate_counts) < 3 * count


def test_pairs_sharing_only_rare_trigrams_are_pruned_before_scoring(spark, monkeypatch):
    rng = random.Random(6)
    candidate_counts = []
    original_best_matches = similarity._best_matches
    names = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(40)]
    addresses = [
        f"{building} {street}" for building in names[:20] for street in names[20:]
    ]
    rng.shuffle(addresses)

    def best_matches_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_best_matches(pairs_df, *args)

    monkeypatch.setattr(similarity, "_best_matches", best_matches_spy)
    texts = [*addresses[:100], addresses[100][:-2]]
    corpus = addresses[100:]
    matches_df = find_similar_texts(
        *(
            spark.createDataFrame(group, "string").toDF("text")
            for group in (texts, corpus)
        ),
        0.7,
    )
    assert_valid_matches(collect_sorted_rows(matches_df), texts, corpus)
    assert sum(candidate_counts) < len(texts)


ADDRESS_SPLIT_CASES = {
    "Flat 3b, Oak Court, 12 McAdam Road, Ashby, AB1 2CD": (
        "3B",
        "Oak Court",
        "12",
        "McAdam Road",
        "Ashby",
        "AB1 2CD",
    ),
    " FLAT\xa03B,\nOAK CT, 12  MCADAM RD., ab12cd ": (
        "3B",
        "Oak Court",
        "12",
        "McAdam Road",
        "Ashby",
        "AB1 2CD",
    ),
    "🏡 st anne's st, AB1 - bright, airy flat": (
        None,
        None,
        None,
        "St Anne's Street",
        "Ashby",
        "AB1",
    ),
    '"The Forge", Tulip Hill, Crown Hill': (
        None,
        "The Forge",
        None,
        "Tulip Hill",
        "Crown Hill",
        None,
    ),
    "Apartment 7 14-16, Kingsmead, Ashby": (
        "7",
        None,
        "14-16",
        "Kingsmead",
        "Ashby",
        None,
    ),
    "Flat 2 - West Wing, Oak Hse - Low Lane": (
        "2",
        "West Wing, Oak House",
        None,
        "Low Lane",
        None,
        None,
    ),
    "Mill Yard": (None, None, None, "Mill Yard", None, None),
    "Elm Road": (None, None, None, "Elm Road", "Ashby", "AB1 9ZZ"),
    "Elm Road, AB1": (None, None, None, "Elm Road", "Ashby", "AB1 9ZZ"),
    "Elm Road, XY9": (None, None, None, "Elm Road", None, "XY9"),
    "": (None,) * 6,
}


def test_addresses_are_parsed_and_standardised(spark, tables):
    geocoded = [address for address in ADDRESS_SPLIT_CASES if address.startswith("Elm")]
    location = tables(
        scraped_cards=[
            card(n, "prop1", address=address)
            for n, address in enumerate([*ADDRESS_SPLIT_CASES, None] * 2)
        ],
        geocode_primary=[
            response(n, address, primary_body(postcode="ab1  9zz"))
            for n, address in enumerate(geocoded)
        ],
    )
    rows = collect_sorted_rows(standardise_addresses(spark, location))
    assert [(row[0], row[1:7]) for row in rows] == sorted(ADDRESS_SPLIT_CASES.items())
    assert {row[7] for row in rows} == {None, "bright, airy flat"}
    assert [row[8] for row in rows].count(
        "Flat 3B, Oak Court, 12 McAdam Road, Ashby, AB1 2CD"
    ) == 2


@pytest.mark.parametrize("part", ["street", "district"])
def test_parsed_components_match_geocoder_components(spark, sample, part):
    component = {"street": "route", "district": "sublocality"}[part]
    component_sql = f"""WITH {CARDS_CTE}, {PRIMARY_CTE}
        SELECT DISTINCT address, [c ->> '$.long_name' FOR c IN json_extract(doc, '$.results[0].address_components[*]')
                                  IF (c ->> '$.types[0]') = '{component}'][1]
        FROM cards JOIN primary_locations USING (request) JOIN primary_fields USING (response_id)"""
    parsed = dict(
        standardise_addresses(spark, sample).select("address", part).collect()
    )
    match_flags = [
        parsed[address] == expected
        for address, expected in fetch_sql_rows(component_sql, sample)
    ]
    assert sum(match_flags) >= 0.95 * len(match_flags) > 0
