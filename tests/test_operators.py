"""Test the generic operators against brute-force implementations on skewed data with one hot key."""

import math
import statistics
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from filingforge.operators import graphs, neighbours, ordered
from filingforge.operators.graphs import (
    find_chain_roots,
    connected_components,
    shortest_paths,
    to_undirected_edges,
)
from filingforge.operators.lookup import salted_join, fits_broadcast, lookup_join
from tests.support.compare import assert_same_rows, collect_rows


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), columns))


def largest_partition_fraction(df):
    sizes = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def skewed():
    rng = Random(1)
    keys = ["hot"] * 12 + [None] * 4 + list("abcd")
    return [
        (rng.choice(keys), number, rng.choice([None, None, None, 1, 2, 30]))
        for number in range(600)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, skewed, how):
    df = table(spark, skewed + skewed[:50], "key", "number", "value")
    lookup = table(
        spark,
        [("hot", "x"), ("a", "y"), ("a", "z"), (None, "never"), ("unused", "w")],
        "key",
        "label",
    )
    assert not fits_broadcast(lookup)
    assert_same_rows(
        lookup_join(df, lookup, "key", how, spread="number"),
        df.join(lookup, "key", how),
    )


def test_salted_lookup_distributes_hot_and_null_keys(spark, as_if_large, skewed):
    df = table(spark, skewed, "key", "number", "value")
    lookup = df.groupBy("key").agg(F.max("number").alias("last"))
    joined = lookup_join(df, lookup, "key", spread="number").filter(
        "last IS NULL OR last >= number"
    )
    assert largest_partition_fraction(joined) < 0.25


@pytest.mark.parametrize("owners, descendants", [(1, 600), (600, 1), (30, 30)])
def test_salted_join_handles_skew_on_either_side(
    spark, as_if_large, owners, descendants
):
    left = table(
        spark, [(n, "hub") for n in range(owners)] + [(-1, "other")], "source", "via"
    )
    right = table(
        spark,
        [("hub", n) for n in range(descendants)] + [("other", -2)],
        "via",
        "target",
    )
    joined = salted_join(left, right, "via", "source", "target")
    assert_same_rows(joined, left.join(right, "via"))
    assert largest_partition_fraction(joined) < 0.25


def test_running_totals_cross_partition_boundaries(spark, as_if_large, skewed):
    df = table(spark, skewed, "key", "number", "value")
    totals = ordered.with_window_measures(
        df, ["key"], ["number"], total=ordered.preceding_total("value")
    )
    expected = [
        (n, sum(value or 0 for other_key, _, value in skewed[:n] if other_key == key))
        for key, n, _ in skewed
    ]
    assert_same_rows(totals.select("number", "total"), expected)


def test_aqe_splits_skewed_partition_of_exact_duplicates(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3000 = 0, id, 1) AS key", "7 AS number"
    )
    joined = (
        lookup_join(df, df.groupBy("key").count(), "key", spread="number")
        .groupBy("key")
        .sum("count")
    )
    assert len(joined.collect()) == 101
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_only_small_dataframes_fit_broadcast(spark):
    assert fits_broadcast(spark.range(10)) and not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("by", [["key"], []])
def test_window_measures_cross_partition_boundaries(spark, as_if_large, skewed, by):
    rows = [
        (key, number, value if number % 97 < 20 else None)
        for key, number, value in skewed
    ]
    result = ordered.with_window_measures(
        table(spark, rows, "key", "number", "value"),
        by,
        [desc("number")],
        position=ordered.position(),
        size=ordered.group_size(),
        total=ordered.group_total("number"),
        previous=ordered.lag_value("value"),
        following=ordered.lead_value("number"),
        last_known=ordered.last_non_null("value"),
    )
    groups = defaultdict(list)
    for row in reversed(rows):
        groups[row[0] if by else None].append(row)
    expected = []
    for group in groups.values():
        numbers, values = [row[1] for row in group] + [None], [None] + [
            row[2] for row in group
        ]
        for index, row in enumerate(group):
            last_non_null = next(
                (value for value in reversed(values[: index + 2]) if value is not None),
                None,
            )
            expected.append(
                (
                    *row,
                    index + 1,
                    len(group),
                    sum(numbers[:-1]),
                    values[index],
                    numbers[index + 1],
                    last_non_null,
                )
            )
    assert_same_rows(result, expected)


def test_flagged_rows_average_to_exact_median(spark, as_if_large, skewed):
    rows = [row for row in skewed if row[2] is not None] + [
        ("one", 0, 5),
        ("two", 0, 5),
        ("two", 1, 8),
    ]
    flagged = ordered.flag_median_rows(
        table(spark, rows, "key", "number", "value"), ["key"], "value", ["number"]
    )
    expected = {
        key: float(statistics.median(row[2] for row in rows if row[0] == key))
        for key, _, _ in rows
    }
    assert_same_rows(
        flagged.filter("is_middle").groupBy("key").avg("value"), expected.items()
    )


@pytest.mark.parametrize("hops", [1, 5])
def test_chain_roots_with_long_chains_and_cycles(spark, monkeypatch, hops):
    monkeypatch.setattr(graphs, "BROADCAST_HOPS", hops)
    parents = {f"c{n}": f"c{n - 1}" for n in range(1, 300)} | {
        f"b{n}": f"b{n - 1}" for n in range(40)
    }
    parents |= {
        "c0": None,
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "tail": "x",
        "alone": None,
    }
    expected = [(f"c{n}", "c0", n, False) for n in range(300)] + [
        (f"b{n}", "b0", n, True) for n in range(40)
    ]
    expected += [
        (node, None, None, None) for node in ("self", "x", "y", "z", "tail")
    ] + [("alone", "alone", 0, False)]
    assert_same_rows(
        find_chain_roots(table(spark, parents.items(), "node", "parent")), expected
    )


@pytest.mark.parametrize("length", [1, 2, 6, 7])
def test_chain_with_missing_parent_is_fully_traversed_despite_unrelated_cycle(
    spark, length
):
    parents = [(f"b{n}", f"b{n - 1}") for n in range(length)] + [("self", "self")]
    expected = [(f"b{n}", "b0", n, True) for n in range(length)] + [
        ("self", None, None, None)
    ]
    assert_same_rows(
        find_chain_roots(table(spark, parents, "node", "parent")), expected
    )


def test_connected_components_of_long_path_star_and_pair(spark):
    path_edges = [(f"p{n:03}", f"p{n + 1:03}") for n in range(200)]
    star_edges = [(f"leaf{n:03}", "the hub") for n in range(300)]
    edges = [
        *path_edges,
        *star_edges,
        *path_edges[:5],
        ("x", "y"),
        ("y", "x"),
        ("self", "self"),
        ("lost", None),
    ]
    expected = [(f"p{n:03}", "p000", 201) for n in range(201)] + [
        ("x", "x", 2),
        ("y", "x", 2),
    ]
    expected += [
        (node, "leaf000", 301)
        for node in ["the hub", *(leaf for leaf, _ in star_edges)]
    ]
    assert_same_rows(
        connected_components(to_undirected_edges(table(spark, edges, "a", "b"))),
        expected,
    )


def test_shortest_paths_with_shortcuts_and_cycles(spark):
    rng = Random(2)
    edges = [(n, n + 1) for n in range(70)] + [
        (rng.randrange(40), rng.randrange(40)) for _ in range(12)
    ]
    expected = []
    for source in range(71):
        seen, frontier, depth = {source}, {source}, 0
        while frontier:
            frontier, depth = {b for a, b in edges if a in frontier} - seen, depth + 1
            seen |= frontier
            expected += [(source, target, depth) for target in frontier]
    assert_same_rows(shortest_paths(table(spark, edges, "a", "b")), expected)


@pytest.mark.parametrize("size", [1, 4, 1100])
def test_nearest_neighbours_are_exact(spark, monkeypatch, as_if_large, size):
    monkeypatch.setattr(neighbours, "POINTS_PER_STRETCH", 64)
    rng = Random(3)
    vectors = [
        (rng.gauss(0, 1), rng.gauss(0, 1), round(rng.gauss(0, 2))) for _ in range(size)
    ]
    vectors[: size // 3] = [(0.1, 0.2, 0)] * (size // 3)
    points = table(
        spark,
        [(n, *map(float, vector)) for n, vector in enumerate(vectors)],
        "id",
        "x",
        "y",
        "w",
    )
    actual = collect_rows(neighbours.nearest_neighbours(points, ["x", "y", "w"], 5))

    assert all(
        a != b and math.isclose(math.dist(vectors[a], vectors[b]), distance)
        for a, _, b, distance in actual
    )
    assert len({(a, b) for a, _, b, _ in actual}) == len(actual)
    expected = [
        (point_id, rank, distance)
        for point_id, vector in enumerate(vectors)
        for rank, distance in enumerate(
            sorted(math.dist(vector, other) for other in vectors)[1:6], 1
        )
    ]
    assert_same_rows([(a, rank, distance) for a, rank, _, distance in actual], expected)
