"""Test operators that split large groups against pure-Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tests.compare import assert_rows_equal
from tests.rows import create_df
from waybill.operators import cooccurrence, quantiles
from waybill.operators.components import connected_components
from waybill.operators.keys import first_per_key, latest_per_key, nulls_last
from waybill.operators.ordering import with_row_number, with_running_totals
from waybill.session import setting


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small test data still spans multiple partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def test_deduplication_handles_ties_and_nulls(spark):
    values = [(None, ["b"]), (1, ["a", "b"]), (1, ["a", None]), (1, ["b"])]
    df = create_df(
        spark, "key string, rank int, items array<string>", [(None, *v) for v in values]
    )
    assert_rows_equal(first_per_key(df, ["key"], ["rank"]), [(None, None, ["b"])])
    assert_rows_equal(
        first_per_key(df, ["key"], nulls_last("rank")), [(None, 1, ["a", None])]
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], ["rank"], n=F.count("*")), [(None, 1, ["b"], 4)]
    )


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_row_numbers_are_consecutive_across_partitions(spark, many_ranges, size):
    rows = [(n * 7919 % 5 if n % 2 else 2, n) for n in range(size)]
    numbered = with_row_number(
        create_df(spark, "a int, b int", rows), [desc("a"), "b"], "no"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_rows_equal(
        numbered,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_running_totals_span_partitions_for_hot_key(spark, many_ranges):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdxyz")
    rows = [(rng.choice(keys), n, rng.randint(-5, 5)) for n in range(3000)]
    totals, expected = Counter(), []
    for key, position, value in rows:
        totals[key] += value
        expected.append((key, position, value, totals[key]))
    df = create_df(spark, "key string, place int, value int", rows)
    assert_rows_equal(
        with_running_totals(df, ["key"], ["place"], {"total": "value"}), expected
    )


def test_bucketed_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "one": [7],
        "equal": [-3] * 50,
        "narrow": [rng.randint(-10, 10) for _ in range(200)],
        None: [rng.randint(-(10**12), 10**12) for _ in range(301)],
    }
    probabilities = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "top": Fraction(1),
    }
    df = create_df(
        spark, "key string, value long", [(k, v) for k in groups for v in groups[k]]
    )
    expected = [
        (
            key,
            *[
                sorted(values)[math.ceil(p * len(values)) - 1]
                for p in probabilities.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        quantiles.compute_bucketed_quantiles(df, ["key"], "value", probabilities),
        expected,
    )


def test_medians_match_python_reference(spark, many_ranges):
    rng = random.Random(5)
    groups = {
        key: [rng.randint(-40, 40) / 8 for _ in range(key or 500)]
        for key in (1, 2, 7, None)
    }
    df = create_df(
        spark,
        "key int, a double, b double",
        [(k, v, -v) for k in groups for v in groups[k]],
    )
    expected = [
        (key, median(values), -median(values)) for key, values in groups.items()
    ]
    assert_rows_equal(quantiles.compute_medians(df, ["key"], ["a", "b"]), expected)


def test_pair_and_partner_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_SIZE", 4)
    rng = random.Random(3)
    groups = [
        sorted(rng.sample(range(60), size))
        for size in [1, 2, 2, 3, 5] * 12 + [25, 25, 40]
    ]
    groups += groups[:5]
    rows = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    memberships = create_df(spark, "group int, member int", rows)

    pair_counts = Counter(
        pair for members in groups for pair in combinations(members, 2)
    )
    repeated_pairs = [
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    ]
    assert_rows_equal(cooccurrence.find_repeated_pairs(memberships), repeated_pairs)
    partner_counts = Counter(member for pair in pair_counts for member in pair)
    assert_rows_equal(
        cooccurrence.count_distinct_partners(memberships), partner_counts.items()
    )


def test_large_group_avoids_pair_explosion(spark):
    large_group = spark.range(100_000).selectExpr("-1L AS group", "id AS member")
    memberships = large_group.union(large_group.selectExpr("member DIV 2", "member"))
    pairs = cooccurrence.find_repeated_pairs(memberships)
    assert_rows_equal(
        pairs.groupBy("together", expr("other - member")).count(), [(2, 1, 50_000)]
    )
    partner_counts = cooccurrence.count_distinct_partners(memberships)
    assert_rows_equal(partner_counts.groupBy("partners").count(), [(99_999, 100_000)])


def test_large_overlapping_groups_avoid_pair_explosion(spark):
    first_group = spark.range(50_000).selectExpr("-1L AS group", "id AS member")
    second_group = first_group.selectExpr("-2L", "member + 1")
    small_groups = first_group.selectExpr(
        "member", "explode(array(member, member + 100000))"
    )
    partner_counts = cooccurrence.count_distinct_partners(
        first_group.union(second_group).union(small_groups)
    )
    expected = [(50_001, 49_999), (50_000, 1), (49_999, 1), (1, 50_000)]
    assert_rows_equal(partner_counts.groupBy("partners").count(), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(350, leaf) for leaf in range(300, 400)]
    edges += [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)
    ] * 2
    reachable = defaultdict(set)
    for edge in edges:
        merged = set(edge).union(*[reachable[endpoint] for endpoint in edge])
        reachable.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in reachable.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )
