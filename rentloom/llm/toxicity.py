"""Toxicity scoring with a lexicon learned from labelled documents.

The lexicon contains words and stems that occur almost exclusively in toxic documents. Levenshtein automata also
match their misspellings, and the context of each match distinguishes quotation from abuse; see
:mod:`rentloom.llm.lexicon`. Logistic regression converts the sum and density of the match weights into a score.
Scoring takes a single scan of the texts, with no shuffle.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from dataclasses import dataclass
from statistics import median

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    least,
    left,
    length,
    lit,
    log,
    log1p,
    lower,
    min_by,
    split,
    when,
    xxhash64,
)

from rentloom.llm.arrays import TokenizedTexts, to_list_array, mix64
from rentloom.llm.corpus import text_hash_key, make_text_udf, text_or_empty
from rentloom.llm.lexicon import SCAN_SCHEMA, Lexicon
from rentloom.session import scratch_table

_TERM_LENGTHS = (3, 32)
_STEM_LENGTHS = (4, 6)
_MIN_DOCUMENTS = 2.5
_MIN_FORMS_PER_STEM = 3
_MAX_OCCURRENCES_PER_DOCUMENT = 3
_MIN_PRECISION = 0.8

# Minimum log-likelihood ratio of a term against the base rate; a sample's many rare words can look toxic by chance.
_MIN_EVIDENCE = 12.0

_DUPLICATE_PROBES = 5

# Density is the weight per _DENSE_WORDS words, capped at 1. _EXTRA_WORDS pads the length to smooth short texts.
_DENSE_WORDS, _EXTRA_WORDS = 50, 25

# Prior means for the intercept and the log-weight and density coefficients.
_PRIOR = (-5.0, 2.0, 5.0)
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that convert its match weights into a score."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = _PRIOR


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Fit a model on the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1), using text features only.

    Uses at most ``max_labelled`` labels, sampled by lowest id hash, and limits the lexicon to ``max_terms`` terms
    and stems. Null ids and labels are dropped, conflicting labels resolve to toxic, and duplicates count once.
    Unless both classes are present, the lexicon is empty and every score is low.
    """
    spark = docs.sparkSession
    labels_by_doc = (
        labels.select("doc_id", col("toxic").cast("int")).dropna().groupBy("doc_id")
    )
    sampled_labels = (
        labels_by_doc.agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(
        min_by("text", text_hash_key()).alias("text")
    )
    sample = scratch_table(deduplicated)

    terms, stems = _learn_toxic_vocabulary(sample, max_terms)
    lexicon = Lexicon(
        terms, stems, _find_harmless_words(sample, Lexicon(terms, stems), max_terms)
    )

    scanned = sample.select("toxic", _scan(spark, lexicon).alias("scan"))
    rows = np.array(
        sorted(scanned.select("toxic", *_build_features(col("scan"))).collect()), float
    )
    rows = rows.reshape(-1, 1 + len(_PRIOR))
    return ToxicityModel(lexicon, _fit_logistic_regression(rows[:, 1:], rows[:, 0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the lexicon ``hits`` for each row's full ``text``.

    Null and empty texts score the same as any text without hits. Each input row produces one output row, including
    duplicates and null ids. Other columns are ignored, and empty input produces empty output.
    """
    scanned = docs.select(
        "doc_id", _scan(docs.sparkSession, model.lexicon).alias("scan")
    )
    return scanned.select(
        "doc_id", _compute_score(col("scan"), model).alias("score"), "scan.hits"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Filter ``docs`` to rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    return docs.where(
        _compute_score(_scan(docs.sparkSession, model.lexicon), model) < threshold
    )


def _scan(spark: SparkSession, lexicon: Lexicon) -> Column:
    # Broadcast the lexicon so each worker reuses its automaton states across tasks.
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)
    return make_text_udf(
        spark, lambda texts: broadcast_lexicon.value.scan(texts), SCAN_SCHEMA
    )("text")


def _build_features(scan: Column) -> list[Column]:
    weight = aggregate(
        scan["hits"]["weight"], lit(0.0), lambda acc, hit_weight: acc + hit_weight
    )
    return [
        lit(1.0),
        log1p(weight),
        least(_DENSE_WORDS * weight / (scan["n_words"] + _EXTRA_WORDS), lit(1.0)),
    ]


def _compute_score(scan: Column, model: ToxicityModel) -> Column:
    return 1 / (
        1
        + exp(
            -sum(
                coef * feature
                for coef, feature in zip(model.coefficients, _build_features(scan))
            )
        )
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Estimate MAP coefficients with damped Newton steps, using a unit-variance normal prior centred on ``_PRIOR``."""
    coefficients = np.array(_PRIOR)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (labels - probs) - (coefficients - _PRIOR)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + np.eye(len(_PRIOR)),
            gradient,
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())


def _learn_toxic_vocabulary(
    sample: DataFrame, max_terms: int
) -> tuple[list[str], list[str]]:
    """Return the terms and stems that are significantly overrepresented in toxic documents."""
    weights = _compute_duplicate_weights(sample)
    n_toxic, n_clean = (
        math.fsum(row["weight"] for row in weights if row["toxic"] == label)
        for label in (1, 0)
    )
    if not n_toxic or not n_clean:
        return [], []
    weights_df = sample.sparkSession.createDataFrame(pa.Table.from_pylist(weights))
    texts = sample.select(xxhash64("doc_id").alias("id"), "text").join(
        broadcast(weights_df), "id"
    )
    words = texts.select(
        "id",
        "toxic",
        "weight",
        explode(split(lower("text"), r"[^\p{L}\p{N}]+")).alias("word"),
    )
    by_document = (
        words.where(length("word").between(*_TERM_LENGTHS))
        .groupBy(*words.columns)
        .count()
    )
    weighted_count = least("count", lit(_MAX_OCCURRENCES_PER_DOCUMENT)) * col("weight")
    by_word = by_document.groupBy("word").agg(
        F.sum(weighted_count * col("toxic")).alias("in_toxic"),
        F.sum(weighted_count * (1 - col("toxic"))).alias("in_clean"),
        F.sum(col("weight") * col("toxic")).alias("documents"),
    )

    # Count each word as a full term (stem length 0) and towards each of its stems.
    candidates = by_word.withColumn("stem_length", explode(lit([0, *_STEM_LENGTHS])))
    is_stem = col("stem_length") > 0
    term = when(is_stem, left("word", "stem_length")).otherwise(col("word"))
    stats = candidates.groupBy("stem_length", term).agg(
        *(
            F.round(F.sum(name), 6).alias(name)
            for name in ("in_toxic", "in_clean", "documents")
        ),
        count_if(col("in_toxic") > 0).alias("forms"),
        F.min("word").alias("first"),
        F.max("word").alias("last"),
    )
    base_rate = n_toxic / (n_toxic + n_clean)
    precision = col("in_toxic") / (col("in_toxic") + col("in_clean"))
    clean_llr = coalesce(
        col("in_clean") * (log1p(-precision) - math.log1p(-base_rate)), lit(0.0)
    )
    llr = col("in_toxic") * log(precision / base_rate) + clean_llr
    is_predictive = (precision >= max(_MIN_PRECISION, base_rate)) & (
        llr >= _MIN_EVIDENCE
    )
    has_support = (col("documents") >= _MIN_DOCUMENTS) & (
        ~is_stem | (col("forms") >= _MIN_FORMS_PER_STEM)
    )
    top_terms = (
        stats.where(is_predictive & has_support)
        .orderBy(llr.desc(), "first", "stem_length")
        .take(max_terms)
    )
    stems = {
        os.path.commonprefix([row["first"], row["last"]])
        for row in top_terms
        if row.stem_length
    }
    shortest_stems = [
        stem for stem in stems if not stem.startswith(tuple(stems - {stem}))
    ]
    return [row["first"] for row in top_terms if not row.stem_length], shortest_stems


def _find_harmless_words(
    sample: DataFrame, lexicon: Lexicon, max_words: int
) -> list[str]:
    """Return false positives of ``lexicon``: words matched in multiple clean documents, and in fewer toxic ones."""
    hits = explode(
        array_distinct(_scan(sample.sparkSession, lexicon)["hits"]["word"])
    ).alias("word")
    by_word = sample.select("toxic", hits).groupBy("word")
    counts = by_word.agg(
        F.sum(1 - col("toxic")).alias("in_clean"), F.sum("toxic").alias("in_toxic")
    )
    false_positives = counts.where("in_clean > greatest(in_toxic, 1)").orderBy(
        desc("in_clean"), "word"
    )
    return [row.word for row in false_positives.take(max_words)]


def _compute_duplicate_weights(sample: DataFrame) -> list[dict]:
    """Return each document's hashed ``id``, ``toxic`` and a ``weight`` that sums to about 1 per near-duplicate group.

    Without weighting, every rare word in a heavily duplicated toxic document would look abusive. Group size is
    estimated from the number of documents that share a MinHash value.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        row_indices, starts, lengths = words.shingles(5)
        hashes = words.run_hashes(starts, lengths)
        minhashes = np.full((_DUPLICATE_PROBES, len(texts)), np.iinfo(np.int64).max)
        for seed in range(_DUPLICATE_PROBES):
            np.minimum.at(
                minhashes[seed],
                row_indices,
                mix64(hashes + np.uint64(seed)).view(np.int64),
            )
        return to_list_array(
            np.arange(len(texts) + 1) * _DUPLICATE_PROBES, minhashes.T.ravel()
        )

    signature = make_text_udf(sample.sparkSession, compute_minhashes, "array<bigint>")(
        "text"
    )
    rows = sample.select(xxhash64("doc_id"), "toxic", signature).collect()
    counts = Counter(minhash for _, _, hashes in rows for minhash in set(hashes))
    return [
        {"id": key, "toxic": toxic, "weight": 1 / median(map(counts.get, hashes))}
        for key, toxic, hashes in rows
    ]
