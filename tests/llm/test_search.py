"""Test top-k search against a brute-force sort of all scores."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm import search
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset


def brute_force_top_k(queries: list[tuple], candidates: list[tuple], k: int) -> Counter:
    neighbours = Counter()
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        neighbours.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )
    return neighbours


@pytest.mark.parametrize("k, part_size", [(5, 150), (400, 1 << 21)])
def test_tiled_top_k_matches_brute_force_with_many_ties(spark, k, part_size):
    rng = Random(k)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(3)] if vec_id % 3 else [2, 2, 2])
        for vec_id in range(-20, 280)
    ]
    rows += [
        (300, []),
        (305, [1]),
        (310, [1, 1, 1, 9]),
        (301, [2, 2, 2]),
        (301, [2, 2, 2]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (None, [9, 9, 9]), (315, None), (320, [9, None])],
        ["vec_id", "embedding"],
    )
    queries_df = with_conflicting_columns(vectors_df).filter("vec_id % 5 = 0")
    actual_df = search.top_k(
        queries_df.union(queries_df),
        with_conflicting_columns(vectors_df),
        k,
        part_size,
        fan_in=3,
    )
    assert to_multiset(actual_df) == brute_force_top_k(
        [row for row in rows if row[0] % 5 == 0], rows, k
    )


def test_large_integers_stay_exact_and_floats_are_not_quantised(spark):
    integer_rows = [
        (0, [2**30, 1]),
        (1, [2**30, 2]),
        (2, [2**30, 3]),
        (3, [-(2**30), 3]),
    ]
    for rows in (integer_rows, [(0, [0.5, 1.0]), (1, [0.25, -2.0]), (2, [4.0, 0.125])]):
        vectors_df = spark.createDataFrame(rows, ["vec_id", "embedding"])
        assert to_multiset(
            search.top_k(vectors_df, vectors_df, 2)
        ) == brute_force_top_k(rows, rows, 2)
    assert (
        search.top_k(vectors_df, vectors_df.limit(0), 2).isEmpty()
        and search.top_k(vectors_df.limit(0), vectors_df, 2).isEmpty()
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.26, -0.01], [math.nan], [1.0, -math.inf], [None], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [
        row[0]
        for row in vectors_df.select(search.quantise(col("embedding"), 4)).collect()
    ] == [[1, -1], *[None] * 4]
