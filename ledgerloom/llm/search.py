"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each task runs a tiled matrix multiplication
of one block with one shard and keeps the top k per query. The partial results are then merged by tree reduction.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgerloom.llm.batches import lengths_to_offsets

SCORES_PER_TILE = 1 << 20


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    all_finite = forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return all_finite.eqNullSafe(True)


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component `x` to the long `floor(scale * x)`. Return null if the vector fails `is_finite`."""
    return when(
        is_finite(vector),
        transform(vector, lambda component: floor(component.cast("double") * scale)),
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices, using the fastest dtype that keeps inner products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).to_numpy() for column in columns]
    width = max(int(row_lengths.max()) for row_lengths in lengths)
    dtype = np.float64
    if values[0].dtype.kind == "i":
        left_max_abs, right_max_abs = (
            max(int(flat_values.max(initial=1)), -int(flat_values.min(initial=0)))
            for flat_values in values
        )
        dtype = np.float64 if left_max_abs * right_max_abs * width < 2**53 else object
    matrices = [np.zeros((len(row_lengths), width), dtype) for row_lengths in lengths]
    for matrix, row_lengths, flat_values in zip(matrices, lengths, values):
        matrix[np.arange(width) < row_lengths[:, None]] = flat_values
    return matrices


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` scores, by partial selection. Ties go to the lower index."""
    kth_index = max(scores.shape[1] - k, 0)
    thresholds = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
    top_k_mask = scores >= thresholds
    for row in np.flatnonzero(np.count_nonzero(top_k_mask, axis=1) > k):
        excess_ties = np.count_nonzero(top_k_mask[row]) - k
        top_k_mask[
            row, np.flatnonzero(scores[row] == thresholds[row])[-excess_ties:]
        ] = False
    rows, columns = np.divmod(np.flatnonzero(top_k_mask), scores.shape[1])
    is_eligible = scores[rows, columns] != -np.inf
    return rows[is_eligible], columns[is_eligible]


def _shard_top_k(
    block: pa.Table, shard: pa.Table, k: int, is_integral: bool
) -> Iterator[pa.ListArray]:
    """Yield the top `k` (`loss`, `vec_id`) hits in a shard for each query in a block. `loss` is the negated score."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _to_padded_matrices(block["embedding"], shard["embedding"])
    rows_per_tile = max(SCORES_PER_TILE // len(candidate_ids), 1)
    for start in range(0, len(queries), rows_per_tile):
        scores = queries[start : start + rows_per_tile] @ candidates.T
        scores[query_ids[start : start + rows_per_tile, None] == candidate_ids] = (
            -np.inf
        )
        if scores.dtype == object:
            scores = np.where(
                scores == -np.inf, scores, scores.clip(1 - 2**63, 2**63 - 1)
            )
        rows, columns = _top_k_indices(scores, k)
        losses = -scores[rows, columns].astype(np.int64 if is_integral else np.float64)
        hits = pa.StructArray.from_arrays(
            [losses, candidate_ids[columns]], ["loss", "vec_id"]
        )
        yield pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(scores))), hits
        )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    partition_size: int = 1 << 21,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each block or shard holds about
    `partition_size` vector components, and each merge combines at most `fan_in` partial results. Integer
    vectors produce exact long scores, clamped to the long range; other types produce doubles. Ties go to
    the smaller id, and a query never matches its own id. Rows with a null id or a vector that fails
    `is_finite` are dropped. Shorter vectors are zero-padded. Queries are deduplicated, but a duplicate
    candidate can be returned once per occurrence. If either input is empty, the result is empty.
    """
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        df = df.filter(col("vec_id").isNotNull() & is_finite(col("embedding")))
        return df.select(
            col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
        )

    def compute_num_partitions(df: DataFrame) -> int:
        return (
            df.select(F.sum(size("embedding") + 1)).first()[0] or 0
        ) // partition_size + 1

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
        )
        return df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        ).groupBy("block", "shard")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        hit_type = pa.struct(
            {"loss": pa.int64() if is_integral else pa.float64(), "vec_id": pa.int64()}
        )
        block = block if len(shard) else block[:0]
        hit_chunks = (
            list(_shard_top_k(block, shard, k, is_integral)) if len(block) else []
        )
        hits = pa.chunked_array(hit_chunks, pa.list_(hit_type))
        return block.select(["vec_id", "variant", "shard"]).append_column("hits", hits)

    queries, candidates = map(select_valid_vectors, inputs)
    num_blocks = compute_num_partitions(queries)
    num_shards = max(
        compute_num_partitions(candidates),
        candidates.sparkSession.sparkContext.defaultParallelism // num_blocks,
    )
    queries = queries.distinct().withColumn("variant", xxhash64("embedding"))
    hit_lists = (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            )
        )
        .applyInArrow(
            search_shard,
            f"vec_id long, variant long, shard int, hits array<struct<loss: {element_type}, vec_id: long>>",
        )
    )
    while num_shards > 1:
        merged_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k)
        parent_shard = expr(f"shard DIV {fan_in}").alias("shard")
        hit_lists = hit_lists.groupBy("vec_id", "variant", parent_shard).agg(
            merged_hits.alias("hits")
        )
        num_shards = -(-num_shards // fan_in)
    ranked_hits = hit_lists.select(
        col("vec_id").alias("query_id"), posexplode("hits").alias("place", "hit")
    )
    return ranked_hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score"
    )
