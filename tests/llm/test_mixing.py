"""Test water-filling against hand-computed targets, and check the sampling invariants."""

from collections import Counter, defaultdict
from random import Random

import pytest

from ledgerloom.llm import mixing
from tests.llm.support import (
    edge_case_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long"


def test_word_count_splits_on_ascii_whitespace(spark):
    expected = Counter(
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in edge_case_rows()
    )
    assert (
        to_multiset(
            mixing.with_word_count(edge_case_documents(spark)), "doc_id", "size"
        )
        == expected
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "a10", "a2", "\uff21", "\U0001f600", None]
    docs_df = spark.createDataFrame(
        [(source,) for source in sources * 2], "source string"
    )
    assert to_multiset(mixing.assign_cyclic_weights(docs_df, (1, 2, 3))) == Counter(
        zip(sources, [1, 2, 3, 1, 2, 3, 1])
    )


@pytest.mark.parametrize(
    "budget, targets", [(None, [0, 30, 360, 610, 0]), (9_000, [0, 30, 360, 2_400, 0])]
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, budget, targets):
    # With a budget of 1,000, the third source starts at 250 and exceeds its cap only after redistribution from the first two.
    rows = [(0, 2.0, 0), (1, 3.0, 10), (2, 2.0, 120), (3, 1.0, 800), (4, 0.0, 70)]
    targets_df = mixing.fill(
        spark.createDataFrame(rows, "place int, weight double, source_size long"),
        budget,
        3,
    )
    assert [row.target for row in sorted(targets_df.collect())] == pytest.approx(
        targets
    )


def test_each_source_is_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = Random(1)
    sources = ["hot"] * 600 + ["small"] * 10 + [None] * 150 + ["unweighted"] * 5
    rows = [
        (doc_id, source, rng.randint(1, 100)) for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "hot", 7),
        (-1, "hot", None),
        (-2, "wordless", 0),
        (-3, None, 9),
        (-3, None, 9),
    ]
    weights = [
        ("hot", 1.0),
        ("small", 3.0),
        (None, 1.0),
        ("wordless", 2.0),
        ("absent", 5.0),
    ]
    weights = spark.createDataFrame(weights, "source string, weight double")
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA)
    )
    mixed_df = mixing.compute_mix(docs_df, weights)

    sampled_sizes = defaultdict(int)
    targets = {}
    mixed_rows = mixed_df.collect()
    for row in mixed_rows:
        assert 0 <= row.copies <= 3 and row.key == "extra"
        sampled_sizes[row.source] += row.copies * (row.size or 0)
        targets[row.source] = row.target
    assert len(mixed_rows) == len(rows) and sum(targets.values()) == pytest.approx(
        sum(size or 0 for *_, size in rows)
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 50 for source, target in targets.items()
    )
    assert (
        targets["hot"] == targets[None]
        and sampled_sizes["small"] == targets["small"]
        and sampled_sizes["unweighted"] == 0
    )

    exploded_df = mixing.explode_copies(
        mixing.compute_mix(docs_df.repartition(3), weights)
    )
    assert to_multiset(exploded_df, "doc_id") == Counter(
        row.doc_id for row in mixed_rows for _ in range(row.copies)
    )
