"""URL filtering for the corpus: apply a matching rule, or fall back to a boosted-tree classifier.

Features, rules and trees all use built-in expressions, so classification scans the URL column once, with no shuffle.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from rentloom.llm.boosting import BoostedTrees, fit_trees

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Maximum number of block rates stored per suffix type; rarer suffixes fall back to the overall rate.
_MAX_SUFFIXES = 200

# Pseudocount for smoothing each suffix's block rate towards the overall rate.
_PRIOR_URLS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """Host and path, such as ``example.com/de/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree classifier over lexical URL features and target-encoded suffixes (block rates)."""

    trees: BoostedTrees
    overall_rate: float
    suffix_rates: Mapping[str, Mapping[str, float]]


def fit_url_model(
    labelled: DataFrame, max_labelled: int = 20_000, rounds: int = 30, depth: int = 3
) -> UrlModel:
    """Fit a model on up to ``max_labelled`` rows of ``url`` and boolean ``blocked``, sampled by lowest URL hash.

    Rows with a null in either column are dropped, and the rest are deduplicated. A model fitted on empty input
    blocks nothing.
    """
    valid_df = labelled.select("url", "blocked").dropna().distinct()
    sample = _with_host_and_path(
        valid_df.orderBy(xxhash64("url"), "url", "blocked").limit(max_labelled)
    )
    lexical = _lexical_features()
    suffixes = _suffixes()
    rows = (
        sample.withColumns(lexical | suffixes)
        .select("blocked", *lexical, *suffixes)
        .collect()
    )
    prior = sum(row.blocked for row in rows) / max(len(rows), 1)
    rates = {}
    for suffix_type in suffixes:
        blocked_counts = Counter(row[suffix_type] for row in rows if row.blocked)
        top_suffixes = Counter(row[suffix_type] for row in rows).most_common(
            _MAX_SUFFIXES
        )
        rates[suffix_type] = {
            suffix: (blocked_counts[suffix] + _PRIOR_URLS * prior)
            / (count + _PRIOR_URLS)
            for suffix, count in top_suffixes
            if count >= _PRIOR_URLS
        }
    features = [
        [
            *(row[name] for name in lexical),
            *(rates[k].get(row[k], prior) for k in suffixes),
        ]
        for row in rows
    ]
    labels = np.array([row.blocked for row in rows], float)
    return UrlModel(
        fit_trees(
            np.array(features, float), [*lexical, *suffixes], labels, rounds, depth
        ),
        prior,
        rates,
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    runs from there to ``?`` or ``#``. The longest matching rule sets the verdict, with ties going to the first.
    If no rule matches, ``rule`` is null and the URL is blocked when its score exceeds ``threshold``.

    A URL that is null or lacks ``://`` has an empty host and path and is scored as usual. Each input row produces one
    output row, including duplicates and null ids. Other columns are ignored, and empty input produces empty output.
    """
    features = _lexical_features()
    for suffix_type, suffix in _suffixes().items():
        rates = model.suffix_rates[suffix_type]
        rate = (
            map_from_arrays(lit(list(rates)), lit(list(rates.values())))[suffix]
            if rates
            else lit(None)
        )
        features[suffix_type] = coalesce(rate, lit(model.overall_rate))
    features_df = _with_host_and_path(pages.select("page_id", "url")).withColumns(
        {**features, "fitting": _longest_matching_rule(rules)}
    )
    scored_df = features_df.withColumn("block_score", model.trees.probability())
    verdict = coalesce(
        "fitting.verdict",
        when(col("block_score") > threshold, "block").otherwise("allow"),
    )
    return scored_df.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        "block_score",
    )


def build_seed_labels(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str]
) -> DataFrame:
    """Return ``url`` and a heuristic ``blocked`` label for an unlabelled crawl.

    A matching rule's verdict sets the label; otherwise a URL is blocked if a word in its host is in ``spam_words``.
    """
    is_spam = arrays_overlap(split("host", "[^a-z]+"), lit(list(spam_words)))
    blocked = coalesce(_longest_matching_rule(rules)["verdict"] == "block", is_spam)
    return _with_host_and_path(pages.select("url")).select(
        "url", blocked.alias("blocked")
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` columns, and replace a null ``url`` with an empty string."""
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return df.withColumns(
        {
            "host": host,
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            "url": url,
        }
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        matches = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        cases.append(
            when(
                matches,
                struct(
                    lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _lexical_features() -> dict[str, Column]:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "query_length": length(query),
        "host_depth": _count_characters(host, "."),
        "path_depth": _count_characters(path, "/"),
        "host_hyphens": _count_characters(host, "-"),
        "digit_ratio": _count_characters(url, string.digits)
        / greatest(length(url), lit(1)),
        "host_digit_ratio": _count_characters(host, string.digits)
        / greatest(length(host), lit(1)),
        "host_entropy": _entropy(host),
        "path_entropy": _entropy(path),
        "parameters": regexp_count(query, lit("[^&;]+")),
        "tracking_parameters": regexp_count(
            query, lit("(?:^|[&;])(?:utm_[a-z]+|ref|aff|clickid)=")
        ),
    }


def _suffixes() -> dict[str, Column]:
    """Return the host and path suffixes whose block rates are used as features."""
    domain = substring_index("host", ".", -2)
    return {
        "top_level_domain": substring_index("host", ".", -1),
        "domain": domain,
        "domain_section": concat(domain, substring_index("path", "/", 2)),
        "extension": regexp_extract("path", r"\.([A-Za-z0-9]{1,5})$", 1),
    }


def _count_characters(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""
    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probs = transform(
        characters,
        lambda character: 1 - length(replace(text, character)) / length(text),
    )
    return aggregate(probs, lit(0.0), lambda acc, p: acc - p * log2(p))
