"""Named queries that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from rentloom.llm.corpus import read_table
from rentloom.llm.credentials import BASE_SECRET_RULES, find_secrets
from rentloom.llm.decontamination import find_contamination
from rentloom.llm.lines import dedupe_lines
from rentloom.llm.near_duplicates import find_near_duplicates
from rentloom.llm.packing import pack_documents
from rentloom.llm.search import quantise_vector, search_top_k
from rentloom.llm.substrings import remove_repeated_substrings
from rentloom.llm.tokens import count_tokens, tokenizer_path
from rentloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from rentloom.llm.urls import Rule, fit_url_model, classify_urls, build_seed_labels

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Hostname keywords that indicate gambling, adult, pharmacy and advertising sites.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "spam",
)


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 2,048-token context length."""
    counts = count_tokens(
        read_table(spark, location, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs = read_table(spark, location, "documents")
    scores = score_toxicity(docs, train_toxicity_model(docs, location))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document to a near-duplicate class (five-word shingles, weighted Jaccard similarity >= 0.8)."""
    return find_near_duplicates(read_table(spark, location, "documents")).select(
        "doc_id", "class_id"
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Return the position of each document piece in 1,024-token sequences that match the corpus's source mixture."""
    return build_packing_manifest(read_table(spark, location, "documents"))


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedupe_lines(read_table(spark, location, "documents"))


def repeated_substrings(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words that fall in repeated 35-word passages, and hash the remaining text."""
    cleaned = remove_repeated_substrings(
        read_table(spark, location, "documents"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those detected by format alone."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.name for rule in BASE_SECRET_RULES]
    return find_secrets(read_table(spark, location, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Return the top five embeddings by inner product for each embedding whose id is divisible by 50."""
    vector = quantise_vector(col("embedding"), 256).alias("vector")
    vectors = read_table(spark, location, "embeddings").select("vec_id", vector)
    return search_top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on the rules and spam hosts."""
    pages = read_table(spark, location, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(build_seed_labels(pages, URL_RULES, SPAM_WORDS))
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark, with a count and digest of the matched items."""
    matches = find_contamination(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def train_toxicity_model(docs: DataFrame, location: str) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` that have labels at ``location``, excluding the holdout set."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, location, "labels").where(~_is_held_out())
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return the pieces, with a checksum in place of the token ids."""
    pieces = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), window=1024, end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
