"""Turn buckets of candidate duplicates into verified links without comparing all pairs in a bucket.

Each member is first compared only with its bucket's leader, which resolves a duplicate group of any size. Members
that don't match the leader may still match each other; :func:`overlap_candidates` finds those pairs with no false
negatives. Only built-in DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from rentloom.operators.joins import lookup_join
from rentloom.session import scratch_table

# Prevents floating-point rounding from rejecting a similarity that is exactly at the threshold.
TOLERANCE = 1e-6


def with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Add the bucket ``size`` and ``leader`` to distinct ``(bucket, node)`` rows, dropping singleton buckets.

    A node's ``rank`` is the total size of its buckets, which is highest for the original of many variants. The
    leader is the member with the highest rank (``leader_rank``), so a node has few leaders even across many buckets.
    """
    sizes = scratch_table(
        members.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    with_size = lookup_join(members, sizes, ["bucket"], ["node"], "inner")
    ranked = scratch_table(
        with_size.withColumn("rank", F.sum("size").over(Window.partitionBy("node")))
    )
    best = ranked.groupBy("bucket").agg(F.max(struct("rank", "node")).alias("best"))
    leaders = best.select(
        "bucket",
        col("best.node").alias("leader"),
        col("best.rank").alias("leader_rank"),
    )
    return scratch_table(
        lookup_join(ranked, scratch_table(leaders), ["bucket"], ["node"], "inner")
    )


def verify_pairs(
    pairs: DataFrame, contents: DataFrame, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the distinct pairs ``(a, b)`` whose contents satisfy ``predicate``.

    ``contents`` has the columns ``node`` and ``content``.
    """
    return verify_distinct_pairs(
        pairs.toDF("a", "b").where("a != b").distinct(),
        contents,
        predicate,
        lookup_join,
    )


def verify_distinct_pairs(
    pairs: DataFrame,
    contents: DataFrame,
    predicate: Callable[[Column, Column], Column],
    join: Callable[..., DataFrame],
) -> DataFrame:
    """Verify pairs ``(a, b)`` that are already deduplicated. See :func:`verify_pairs`.

    The join key ``b`` may be heavily skewed; ``join`` is used to look up its content.
    """
    left, right = (
        contents.select(col("node").alias(side), col("content").alias(f"of_{side}"))
        for side in "ab"
    )
    with_right = join(pairs, right, ["b"], ["a"], "inner")
    return scratch_table(
        with_right.join(left, "a")
        .where(predicate(col("of_a"), col("of_b")))
        .select("a", "b")
    )


def overlap_candidates(
    uses: DataFrame,
    share: float,
    of_larger: bool = False,
    join: Callable[..., DataFrame] = lookup_join,
) -> DataFrame:
    """Return candidate pairs, including all whose token multisets overlap by at least ``share`` of their combined size.

    ``uses`` has one row per ``node`` and ``token``, with ``weight`` summing to the node's ``size``. Pairs are generated
    within a ``scope``, but not within a ``group`` of already linked nodes. Large groups should have a high
    ``group_rank``. If ``of_larger`` is set, ``share`` applies to the larger size only. ``join`` performs the lookups.

    This is prefix filtering with the positional bound of Xiao et al. (2008). With tokens sorted rarest first, the
    overlap of two multisets cannot exceed the weight either has remaining at their first shared token. This bounds
    the size of a match at each token, and rules out all matches at boilerplate tokens.
    """
    uses = uses.withColumn("token", xxhash64("scope", "token"))
    token_stats = uses.groupBy("token").agg(
        count("*").alias("frequency"),
        bit_xor(xxhash64("scope", "node")).alias("holders"),
        (F.min("group") != F.max("group")).alias("across_groups"),
    )
    cross_group_tokens = scratch_table(
        token_stats.where("across_groups").drop("across_groups")
    )

    # Merge tokens that occur in the same set of nodes, such as those of a shared passage, as they yield the same pairs.
    member_cols = ["scope", "node", "group", "group_rank", "size"]
    grouped = join(uses, cross_group_tokens, ["token"], ["node"], "inner").groupBy(
        *member_cols, "frequency", "holders"
    )
    merged = grouped.agg(F.sum("weight").alias("weight"))
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("scope", "node").orderBy(desc("frequency"), "holders")
    )
    if of_larger:
        min_size = col("size") * share - TOLERANCE
        max_size = when(suffix_weight >= min_size, suffix_weight / share)
    else:
        min_size = col("size") * share / (1 - share) - TOLERANCE
        max_size = suffix_weight / share - col("size")
    bounded = merged.withColumn("largest", floor(max_size + TOLERANCE))
    postings = scratch_table(
        bounded.where(col("largest") >= min_size).select(
            *member_cols, "holders", "largest"
        )
    )

    # Exclude each token's top-ranked group from the probe side, since probes from the other groups find its pairs.
    posting_stats = postings.groupBy("holders").agg(
        F.max(struct("group_rank", "group"))["group"].alias("foremost"),
        collect_set("size").alias("sizes"),
    )
    probes = join(
        postings, scratch_table(posting_stats), ["holders"], ["node"], "inner"
    ).where("group != foremost")
    eligible_sizes = F.filter(
        "sizes", lambda size: size.between(min_size, col("largest"))
    )
    inverted_index = postings.selectExpr(
        "holders", "size AS sought", "struct(node, group, largest) AS other"
    )
    candidates = probes.withColumn("sought", explode(eligible_sizes)).join(
        inverted_index, ["holders", "sought"]
    )
    return candidates.where("group != other.group AND size <= other.largest").select(
        least("node", "other.node").alias("a"),
        greatest("node", "other.node").alias("b"),
    )
