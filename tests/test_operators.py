"""Tests comparing the generic operators with brute-force results on skewed inputs."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from rentloom.operators import components, quantiles
from rentloom.operators.components import connected_components, with_components
from rentloom.operators.constraints import (
    ConstraintError,
    count_violations,
    raise_on_violations,
)
from rentloom.operators.intervals import number_episodes
from rentloom.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    as_of_join,
    lookup_join,
    salted_join,
)
from rentloom.operators.nearest import nearest_neighbours
from rentloom.operators.ranking import keep_first_per_key
from rentloom.operators.sampling import stratified_sample
from rentloom.tables import PRICES, PROPERTIES
from tests.builders import day, property_row
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows where one third have hot key 1 and one third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 20_000).selectExpr(
        "id AS key", "repeat('x', 100) || id AS label"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_same_rows(
        salted_join(skewed, lookup, ["key"], ["id"], how),
        skewed.join(lookup, "key", how),
    )


def test_salted_join_balances_hot_and_null_keys_across_partitions(
    spark, skewed, lookup
):
    with settings(spark, NO_COALESCE_CONF):
        joined_df = salted_join(skewed, lookup, ["key"], ["id"]).select(
            spark_partition_id(), "label"
        )
        partition_sizes = Counter(row[0] for row in joined_df.collect())
    assert (
        len(partition_sizes) == 8 and max(partition_sizes.values()) < 1.2 * 30_000 / 8
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed, lookup):
    with pytest.raises(ValueError, match="unmatched"):
        salted_join(skewed, lookup, ["key"], ["id"], "full")
    with pytest.raises(ValueError, match="types"):
        salted_join(skewed, lookup.selectExpr("int(key) AS key"), ["key"], ["id"])


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, lookup):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "3000000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(skewed, lookup, ["key"], ["id"])
        )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "2000000"}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(skewed, lookup, ["key"], ["id"])
        )


def test_as_of_join_never_matches_future_rows(spark):
    series = spark.createDataFrame(
        [(day(2), "a"), (day(3), "b"), (day(9), "c")], "since date, value string"
    )
    days = spark.createDataFrame(
        [(None,), *((day(n),) for n in (1, 2, 3, 8, 9, 500))], "day date"
    )
    joined_df = as_of_join(days, col("day"), series, "since")
    assert [row[2] for row in collect_sorted_rows(joined_df)] == [
        None,
        None,
        "a",
        "b",
        "b",
        "c",
        "c",
    ]


@pytest.mark.parametrize("order", [["b"], ["a", "b"]])
def test_keep_first_per_key_preserves_entire_row_including_nulls(spark, order):
    df = spark.createDataFrame(
        [(1, 1, 2, "late"), (1, 1, 1, None), (2, 1, 3, "only")] * 2,
        ["key", "a", "b", "v"],
    )
    assert collect_sorted_rows(
        keep_first_per_key(df, ["key"], order, n=count("*"))
    ) == [(1, 1, 1, None, 4), (2, 1, 3, "only", 2)]


def test_histogram_statistics(spark):
    groups = {
        "mixed": [1000, 1501, None],
        "negative": [-7, -8],
        "null": [None],
        "large": [2**31 - 1] * 3,
    }
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in values], "k string, v int"
    )
    aggregates = (
        quantiles.row_count(),
        quantiles.truncated_mean("v"),
        quantiles.mean("v"),
        quantiles.median("v"),
    )
    assert collect_sorted_rows(
        quantiles.histogram(df, ["k"], "v").groupBy("k").agg(*aggregates)
    ) == [
        ("large", 3, 2**31 - 1, 2**31 - 1, 2**31 - 1),
        ("mixed", 3, 1250, 1250.5, 1250.5),
        ("negative", 2, -7, -7.5, -7.5),
        ("null", 1, None, None, None),
    ]


def test_banded_median_matches_exact_median(spark):
    rng = random.Random(1)
    group_specs = product((1, 2, 3, 50, 501), (3, 10**5, 10**10))
    groups = [
        [rng.randint(-bound, bound) for _ in range(size)] for size, bound in group_specs
    ]
    df = spark.createDataFrame(
        [(k, v) for k, group in enumerate(groups) for v in [*group, None]],
        "k int, v bigint",
    )
    assert collect_sorted_rows(quantiles.banded_median(df, ["k"], "v")) == list(
        enumerate(map(statistics.median, groups))
    )


def test_episode_gap_is_measured_from_running_max_end_date(spark):
    intervals = [(0, 10), (1, 2), (13, 13), (17, 18), (17, 18)]
    df = spark.createDataFrame(
        [(1, day(start), day(end)) for start, end in intervals],
        "k int, start date, end date",
    )
    episodes = number_episodes(df, ["k"], "start", "end", timedelta(days=3), "episode")
    assert [row[3] for row in collect_sorted_rows(episodes)] == [1, 1, 1, 2, 2]


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    rng = random.Random(2)
    ids = rng.sample(range(-(10**15), 10**15), 3003)
    path = ids[:2000]
    star = ids[2000:3000]
    isolated = ids[3000:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        (isolated[0], isolated[0]),
        (path[1], path[0]),
    ]
    rng.shuffle(edges)
    nodes = spark.createDataFrame([(node,) for node in ids], "id bigint")
    edges_df = spark.createDataFrame(edges, ["a", "b"])
    with settings(spark, NO_COALESCE_CONF):
        actual_df = with_components(
            nodes, "id", edges_df, least=F.min("id"), n=count("*")
        )
    components = [path, star, *([node] for node in isolated)]
    assert_same_rows(
        actual_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


@pytest.mark.parametrize("in_python", [True, False])
def test_connected_components_in_small_chunks_with_and_without_python(
    spark, monkeypatch, in_python
):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 20)
    edges = (
        [(node, node + 1) for node in range(99)]
        + [(100, node) for node in range(101, 200)]
        + [(200, 200)]
    )
    random.Random(4).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        labels = connected_components(
            spark.createDataFrame(edges, ["a", "b"]).coalesce(1), in_python
        )
    component_stats = (
        labels.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(component_stats) == [
        (0, 99, 100),
        (100, 199, 100),
        (200, 200, 1),
    ]


@pytest.mark.parametrize("size", [1, 3, 900])
def test_nearest_neighbours_match_brute_force(spark, no_broadcasts, size):
    rng = random.Random(size)

    def generate_point():
        bound = rng.choice([0, 0, 4, 10**6, 10**6, 8 * 10**12])
        return rng.randint(-bound, bound), rng.randint(-bound, bound)

    points = [(*generate_point(), item) for item in range(size)]
    expected = []
    for x, y, item in points:
        neighbours = sorted(
            ((x - p) ** 2 + (y - q) ** 2, neighbour)
            for p, q, neighbour in points
            if neighbour != item
        )
        expected += [
            (item, rank, neighbour)
            for rank, (_, neighbour) in enumerate(neighbours[:5], start=1)
        ]
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            nearest_neighbours(spark.createDataFrame(points, ["x", "y", "item"]), 5),
            expected,
        )


def test_stratified_sample_is_deterministic_with_expected_sizes_and_weights(spark):
    df = spark.range(20_007).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'few' WHEN id < 500 THEN 'some' END AS kind"
    )
    sampled_rows = collect_sorted_rows(stratified_sample(df, ["kind"], ["id"], 50))
    sample_sizes = Counter(row[1:] for row in sampled_rows)
    assert sample_sizes == {
        ("few", 7, 1.0): 7,
        ("some", 493, 9.86): 50,
        (None, 19_507, 390.14): 50,
    }
    assert (
        collect_sorted_rows(stratified_sample(df.repartition(3), ["kind"], ["id"], 50))
        == sampled_rows
    )
    assert (
        collect_sorted_rows(stratified_sample(df, ["kind"], ["id"], 50, seed=1))
        != sampled_rows
    )


def test_violations_are_counted_for_every_constraint_type(spark):
    rows_by_table = {
        PROPERTIES: [
            property_row(1),
            property_row(1),
            property_row(1),
            property_row(2, address=None),
            property_row(3, "é" * 100, "x" * 11),
        ],
        PRICES: [(1, day(0), None), (9, day(0), 1), (9, day(1), 1), (1, None, 1)],
    }
    violations = count_violations(
        rows_by_table, lambda table: table.literal(spark, rows_by_table[table])
    )
    assert collect_sorted_rows(violations.where("violations > 0")) == [
        ("prices", "parent", "properties", 2),
        ("prices", "required", "price_date", 1),
        ("properties", "length", "postcode", 1),
        ("properties", "required", "address", 1),
        ("properties", "unique", "prop_id", 2),
    ]
    with pytest.raises(ConstraintError, match=r"2 rows break unique\(prop_id\)"):
        raise_on_violations(violations)
