"""Near-duplicate removal with SimHash, using vantage-point trees for exact Hamming-distance search.

Each node splits fingerprints at their median Hamming distance from a vantage point. By the triangle
inequality, a fingerprint can have neighbours in the other branch only if it lies within the search radius
of the boundary, in which case it is replicated to that branch. The `home` column distinguishes the primary
copy from its replicas. The top of the tree is built from a sample and routes fingerprints to overlapping
shards. Each shard builds its own subtree in a separate task.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, to_json

from ledgerloom.llm.batches import (
    limit_arrow_batch_size,
    splitmix64_finalise,
    sample,
    iter_text_slices,
)
from ledgerloom.llm.expressions import row_key
from ledgerloom.operators.execution import materialize
from ledgerloom.operators.graphs import connected_components

LEAF_SIZE = 128
SAMPLES_PER_SHARD = 32
CHUNK_SIZE = 1 << 18
Split = tuple[np.uint64, int]
Tree = int | tuple[Split, "Tree", "Tree"]


def _simhash(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bit_counts += (
            np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Add a SimHash `fingerprint` (long) with the bits that are set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    `shingle_words` words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    limit_arrow_batch_size(docs)

    @arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            digests = (
                _simhash(text, shingle_words, seed)
                for text in texts.cast(pa.large_binary()).to_pylist()
            )
            yield pa.array(np.frombuffer(b"".join(digests), "<i8"))

    return docs.withColumn("fingerprint", simhash_udf("text"))


def _choose_split(points: np.ndarray) -> Split:
    """Choose a vantage point and the distance that splits `points` most evenly. Requires two or more distinct points."""
    vantage_point = points[
        splitmix64_finalise(points + np.uint64(len(points))).argmin()
    ]
    cumulative_counts = np.bincount(np.bitwise_count(points ^ vantage_point)).cumsum()[
        :-1
    ]
    return vantage_point, int(np.abs(2 * cumulative_counts - len(points)).argmin())


def _partition_points(
    points: np.ndarray, is_primary: np.ndarray, split: Split, radius: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Partition points into the inner and outer branches, each with a mask that is true for primaries, not replicas.

    Each pair only needs to be compared once, so primaries are replicated to the outer branch but never to the inner.
    """
    vantage_point, boundary = split
    distance = np.bitwise_count(points ^ vantage_point).view(np.int8)
    is_inside = distance <= boundary
    inner_mask = is_inside | ~is_primary & (distance <= boundary + radius)
    outer_mask = distance > boundary - radius
    return [
        (points[inner_mask], is_primary[inner_mask]),
        (points[outer_mask], (is_primary & ~is_inside)[outer_mask]),
    ]


def _build_routing_tree(points: np.ndarray, shard_ids: Iterator[int]) -> Tree:
    if len(points) <= SAMPLES_PER_SHARD:
        return next(shard_ids)
    split = _choose_split(points)
    branches = _partition_points(points, np.ones(len(points), bool), split, 0)
    return split, *(_build_routing_tree(branch, shard_ids) for branch, _ in branches)


def _route_to_shards(
    tree: Tree, points: np.ndarray, is_primary: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    if not len(points):
        return
    if isinstance(tree, int):
        yield pa.record_batch(
            {
                "shard": np.full(len(points), tree),
                "fingerprint": points.view(np.int64),
                "home": is_primary,
            }
        )
        return
    for subtree, branch in zip(
        tree[1:], _partition_points(points, is_primary, tree[0], radius)
    ):
        yield from _route_to_shards(subtree, *branch, radius)


def find_close_pairs(
    points: np.ndarray, is_primary: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield two-column chunks of all pairs of distinct `points` within `radius` bits that include a primary."""
    stack = [(points, is_primary)]
    while stack:
        points, is_primary = stack.pop()
        primaries = points[is_primary]
        if len(primaries) > LEAF_SIZE:
            stack += _partition_points(
                points, is_primary, _choose_split(primaries), radius
            )
            continue
        for start in range(0, len(points), CHUNK_SIZE // LEAF_SIZE):
            within_radius = (
                np.bitwise_count(
                    points[start : start + CHUNK_SIZE // LEAF_SIZE, None] ^ primaries
                )
                <= radius
            )
            rows, columns = np.divmod(
                np.flatnonzero(within_radius), max(len(primaries), 1)
            )
            pairs = np.column_stack([points[start + rows], primaries[columns]])
            yield pairs[~is_primary[start + rows] | (pairs[:, 0] < pairs[:, 1])]


def _build_spanning_forest(points: np.ndarray, pairs: Iterator[np.ndarray]) -> pa.Table:
    """Reduce `pairs` by union-find to at most one edge per point, preserving the connected components."""
    points = np.sort(points)
    parent = np.arange(len(points))
    while chunks := list(islice(pairs, 64)):
        endpoints = np.searchsorted(points, np.concatenate(chunks))
        while len(endpoints):
            roots = parent[endpoints]
            while (parent[roots] != roots).any():
                roots = parent[roots]
            parent[endpoints] = roots
            endpoints = roots[roots[:, 0] != roots[:, 1]]
            np.minimum.at(parent, endpoints.max(1), endpoints.min(1))
    while (parent != parent[parent]).any():
        parent = parent[parent]
    is_non_root = parent != np.arange(len(points))
    return pa.table(
        {
            "a": points[is_non_root].view(np.int64),
            "b": points[parent[is_non_root]].view(np.int64),
        }
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = 1 << 18
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be distinct and materialized. Each shard holds about `shard_size` primaries.
    Replication adds roughly a third each time the shard count doubles, so shards should be as large as
    task memory allows.
    """
    num_fingerprints = fingerprints.count()
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        -(-num_fingerprints // shard_size),
        min(parallelism, num_fingerprints // (16 * LEAF_SIZE)),
        1,
    )
    sample_table = sample(
        fingerprints.select("fingerprint"),
        "fingerprint",
        SAMPLES_PER_SHARD * num_shards,
        num_fingerprints,
    ).toArrow()
    tree = _build_routing_tree(
        sample_table[0].to_numpy().view(np.uint64), iter(range(len(sample_table) + 1))
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunks := [batch[0].to_numpy() for batch in islice(batches, 100)]:
            points = np.concatenate(chunks).view(np.uint64)
            yield from _route_to_shards(
                tree, points, np.ones(len(points), bool), max_distance
            )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        return _build_spanning_forest(
            points, find_close_pairs(points, shard["home"].to_numpy(), max_distance)
        )

    sharded_fingerprints = fingerprints.select("fingerprint").mapInArrow(
        route_batches, "shard long, fingerprint long, home boolean"
    )
    return sharded_fingerprints.groupBy("shard").applyInArrow(
        find_shard_edges, "a long, b long"
    )


def _find_group_representatives(
    members: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Map each distinct `fingerprint` to its representative (`leader`), the minimum `member` in its component."""
    distinct_fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    edges = build_similarity_edges(
        distinct_fingerprints, max_distance, shard_size
    ).selectExpr("string(a) AS a", "string(b) AS b")
    components = connected_components(edges).selectExpr(
        "bigint(node) AS fingerprint", "component"
    )
    by_component = components.join(distinct_fingerprints, "fingerprint").groupBy(
        "component"
    )
    representatives = materialize(by_component.agg(F.min("member").alias("leader")))
    assignments = distinct_fingerprints.join(
        components.join(representatives, "component"), "fingerprint", "left"
    )
    return assignments.select(
        "fingerprint", coalesce("leader", "member").alias("leader")
    )


def find_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 1 << 18,
) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `component_id` (the minimum id in the component) for each row.

    Documents are connected if their fingerprints differ by at most `max_distance` bits. Exact duplicates
    share a fingerprint, which is searched only once. Texts without words get no special treatment.
    Duplicate rows are preserved. `component_id` is null only if every id in the component is null.
    """
    members = materialize(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    representatives = materialize(
        _find_group_representatives(
            members.toDF("member", "fingerprint"), max_distance, shard_size
        )
    )
    return members.join(representatives, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "leader AS component_id"
    )


def deduplicate(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 1 << 18,
) -> DataFrame:
    """Keep the full row with the minimum id (nulls last) from each component, as defined by `find_components`.

    If that row has exact duplicates, only one copy is kept.
    """
    members = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    representatives = _find_group_representatives(
        members.select("fingerprint", row_key().alias("member")),
        max_distance,
        shard_size,
    )
    keyed_rows = docs.select(row_key().alias("leader"), struct("*").alias("row"))
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("leader").orderBy(tiebreaker))
    unique_rows = keyed_rows.withColumn("copy", row_number).filter("copy = 1")
    return unique_rows.join(
        representatives.select("leader").distinct(), "leader", "semi"
    ).select("row.*")
