"""Compare the shared operators with brute-force implementations, using data spread across many partitions."""

from collections import Counter, defaultdict
from random import Random
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, struct, when

from ledgerloom.operators import conform, graphs, joins, ordering
from ledgerloom.operators.execution import run_concurrently, materialize
from ledgerloom.schemas import TEXT, columns
from ledgerloom.session import new_scratch_path
from ledgerloom.sinks.database import Database
from tests.support import to_multiset, configured, make_df

EDGE_SCHEMA = columns(a=TEXT, b=TEXT)


@pytest.fixture
def many_tasks(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 50% of rows share one hot key and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 37) END AS key"
    return spark.range(2_000).selectExpr(key_expr, "id", "id * 7919 % 101 AS value")


def test_with_running_sums_matches_window_sum(skewed, many_tasks):
    actual_df = ordering.with_running_sums(
        skewed, ["key"], [desc("value"), "id"], {"running": col("value")}
    )
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.sum("value").over(window.orderBy(desc("value"), "id")),
        F.sum("value").over(window),
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("rows", [0, 3, 2_000])
def test_with_previous_matches_window_lag(skewed, many_tasks, rows):
    subset_df = skewed.filter(col("id") < rows)
    previous = lag(struct("value", "id")).over(
        Window.partitionBy("key").orderBy("value", "id")
    )
    expected_df = subset_df.select("key", "value", "id", previous)
    assert to_multiset(
        ordering.with_previous(subset_df, ["key"], ["value", "id"])
    ) == to_multiset(expected_df)


def test_with_rank_matches_window_rank(skewed, many_tasks):
    scored_df = skewed.withColumn("value", expr("nullif(value % 4, 0)"))
    rank = when(
        col("value").isNotNull(),
        F.rank().over(Window.partitionBy("key").orderBy(desc("value"))),
    )
    assert to_multiset(
        ordering.with_rank(scored_df, ["key"], "value", "id", "place")
    ) == to_multiset(scored_df.select("*", rank))


def test_connected_components_on_chain_star_and_random_graphs(spark, many_tasks):
    rng = Random(3)
    edges = [(f"chain {step:04d}", f"chain {step + 1:04d}") for step in range(1_000)]
    edges += [("hub", f"spoke {number}") for number in range(500)]
    edges += [(str(rng.randrange(600)), str(rng.randrange(600))) for _ in range(300)]
    edges += [("alone", "alone"), ("", "ế"), ("ế", "")]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    components_df = graphs.connected_components(
        make_df(spark, EDGE_SCHEMA, *({"a": a, "b": b} for a, b in edges))
    )
    for node, component in components_df.collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_empty_graph_has_no_components(spark):
    assert graphs.connected_components(make_df(spark, EDGE_SCHEMA)).isEmpty()


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {str(level): str(level + 1) for level in range(70)}
    parents |= {
        "a": "b",
        "b": "c",
        "c": "a",
        "below": "a",
        "self": "self",
        "root": None,
    }
    expected = Counter()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected[node, ancestor], ancestor = 1, parents[ancestor]
    nodes_df = make_df(
        spark,
        EDGE_SCHEMA,
        *({"a": node, "b": parent} for node, parent in parents.items()),
    ).toDF("node", "parent")
    assert to_multiset(graphs.find_ancestors(nodes_df)) == expected


def test_join_aggregated_uses_skew_join_when_broadcast_is_disabled(spark):
    key_expr = "IF(id % 3 = 0, 0, id % 5000) AS key"
    facts_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        key_expr, "sha(string(id))"
    )
    summary_df = spark.range(10_000).groupBy(expr("id % 5000 AS key")).count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    }
    with configured(spark, skew_join_conf):
        joined_df = joins.join_aggregated(facts_df, summary_df, ["key"])
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_flag_members_does_not_duplicate_rows_or_match_null_keys(spark):
    df = make_df(spark, EDGE_SCHEMA, {"a": "x"}, {"a": "y"}, {})
    members_df = make_df(spark, EDGE_SCHEMA, {"a": "x"}, {"a": "x"}, {})
    flagged_df = joins.flag_members(df, members_df, ["a"], "known")
    assert to_multiset(flagged_df, "a", "known") == Counter(
        [("x", True), ("y", False), (None, False)]
    )


def test_empty_strings_and_nan_become_null(spark):
    df = spark.sql("VALUES ('', double('NaN')), (' ', 0D)")
    assert to_multiset(conform.missing_to_null(df)) == Counter(
        [(None, None), (" ", 0.0)]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_rejects_local_scratch_dir_and_embedded_database():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "rows")
    with pytest.raises(RuntimeError, match="embedded database"):
        Database.embedded(cluster_session)


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
