"""Test SimHash fingerprints, near-duplicate pairs and connected components against reference implementations."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerloom.llm import simhash
from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)
from tests.support import to_multiset


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, 1))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if words and 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_pairs(points: np.ndarray, radius: int) -> list[tuple[int, int]]:
    left, right = np.nonzero(
        (np.bitwise_count(points[:, None] ^ points) <= radius)
        & (points[:, None] < points)
    )
    return sorted(zip(points[left].tolist(), points[right].tolist()))


def groups(edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def clustered_points(count: int) -> np.ndarray:
    """Generate fingerprints from a dense 8-bit hypercube and random walks that flip a few bits per step."""
    rng, points = Random(1), list(range(256))
    while len(points) < count:
        flip_mask = sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))})
        points.append(
            points[-1] ^ flip_mask if rng.random() < 0.8 else rng.getrandbits(64)
        )
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_finds_every_close_pair_exactly_once(radius):
    points = clustered_points(3_000)
    actual = np.concatenate(
        list(simhash.find_close_pairs(points, np.ones(len(points), bool), radius))
    )
    assert sorted(map(tuple, np.sort(actual).tolist())) == brute_force_pairs(
        points, radius
    )


def test_sharding_preserves_connected_components(spark):
    points = clustered_points(3_000)
    edges_df = simhash.build_similarity_edges(
        spark.createDataFrame(pa.table({"fingerprint": points.view(np.int64)})),
        2,
        shard_size=150,
    )
    assert groups(
        [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    ) == groups(brute_force_pairs(points, 2))


def test_components_are_labelled_by_min_doc_id(spark):
    rng = Random(2)
    base_text = random_text(rng, 400)
    rows = edge_case_rows() + [
        (200 - step, f"{base_text} {random_text(rng, step)}") for step in range(40)
    ]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    distinct_fingerprints = np.array([*{*fingerprints.values()}], np.uint64)
    components = {value: value for value in fingerprints.values()} | groups(
        brute_force_pairs(distinct_fingerprints, 2)
    )

    def min_doc_id(text: str | None) -> int | None:
        ids = {
            doc_id
            for doc_id, other_text in rows
            if components[fingerprints[other_text]] == components[fingerprints[text]]
        }
        return min(ids - {None}, default=None)

    docs_df = edge_case_documents(spark).unionByName(
        documents(spark, *reversed([*zip(*rows[-40:])])), allowMissingColumns=True
    )
    actual = Counter(
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in simhash.find_components(docs_df).collect()
    )
    assert actual == Counter(
        (doc_id, fingerprints[text], min_doc_id(text)) for doc_id, text in rows
    )
    assert len(set(components.values())) < len(components)


def test_deduplicate_keeps_one_full_row_per_component(spark):
    docs_df = edge_case_documents(spark)
    deduplicated_df = simhash.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        {row for row in edge_case_rows() if row[0] not in (1, 2, 5)}
    )


def test_empty_input_has_no_components(spark):
    assert simhash.find_components(documents(spark, [])).isEmpty()
