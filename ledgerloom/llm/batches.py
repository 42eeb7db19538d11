"""Partitioning and batching utilities that maintain parallelism and bound task memory."""

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, log2, octet_length, pmod, xxhash64

from ledgerloom.operators.execution import spread

BATCH_BYTES = 6 << 20


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a Parquet table. If `spread_by` is set and there are too few splits, repartition across all cores."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")
    return spread(df, spread_by) if spread_by else df


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample(df: DataFrame, column: str, sample_size: int, total_rows: int) -> DataFrame:
    """Deterministically sample at most `sample_size` of `total_rows` rows, taking the lowest hash buckets of `column`."""
    hash_bucket = pmod(xxhash64(column), lit(max(total_rows, 1)))
    return (
        df.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, column)
        .limit(sample_size)
    )


def select_top_words(
    word_counts: DataFrame, limit: int, max_bytes: int = 32
) -> DataFrame:
    """Return at most `limit` rows of (`word`, `uses`, ...) for the most frequent repeated words of up to `max_bytes` bytes.

    The cutoff comes from a histogram of the counts, which avoids sorting the words and bounds the result size.
    """
    candidates = word_counts.filter(
        (octet_length("word") <= max_bytes) & (col("uses") > 1)
    )
    frequency_bucket = floor(log2("uses") * 8)
    cumulative_count, cutoff = 0, 0
    for bucket, count in sorted(
        candidates.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            cutoff = bucket
            break
    return candidates.filter(frequency_bucket > cutoff)


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, unless the session already sets a limit.

    Long texts fill Spark's default 64 MB batches, and a task holds several off-heap copies of each batch.
    Rows are never split, and the batch size does not affect results.
    """
    conf = df.sparkSession.conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf.set(key, conf.get(key, str(BATCH_BYTES)))


def release_memory() -> None:
    """Release unused memory from Arrow's pool. In a long-lived process it would otherwise accumulate across stages."""
    pa.default_memory_pool().release_unused()


def slices(values: pa.Array, sizes: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices whose `sizes` sum to about `target_size`. Individual values are never split."""
    slice_ids = (
        np.cumsum(np.concatenate([[0], sizes.to_numpy()[:-1]]), dtype=np.int64)
        // target_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (
        values[start:end]
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )


def iter_text_slices(
    batches: Iterable[pa.Array], target_bytes: int = 1 << 20
) -> Iterator[pa.Array]:
    """Yield a task's texts in slices of about `target_bytes` bytes, replacing nulls with empty strings."""
    for texts in batches:
        for text_slice in slices(
            texts, pc.binary_length(texts).fill_null(0), target_bytes
        ):
            yield text_slice.fill_null("")
            release_memory()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
