"""Scaled MinHash (FracMinHash) document sketches, using only built-in Spark functions.

A sketch keeps every shingle hash within a fixed fraction of the hash range. Its size therefore grows with
the text, and sketches can be merged by set union. The fraction of one sketch found in another estimates
containment, even when the texts differ greatly in length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.llm.expressions import bind, words


def fingerprint(text: Column, scale: int = 8, shingle_size: int = 5) -> Column:
    """Return a struct of `hashes`, a sorted sketch sampling 1 in `scale` shingles, and `digest`, the full-text hash.

    Words are lowercased before shingling. Text with fewer than `shingle_size` words forms a single shingle,
    and null or empty text has none. The digest distinguishes short texts whose sketches are both empty.
    """
    text = coalesce(text, lit(""))
    threshold = 2**63 // scale - 1

    def sample_shingle_hashes(tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - shingle_size, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *(get(tokens, start + i) for i in range(shingle_size))
            ),
        )
        sampled = F.filter(
            hashes, lambda value: shiftrightunsigned(value, 1) <= threshold
        )
        return when(size(tokens) > 0, sampled).otherwise(array().cast("array<long>"))

    hashes = sort_array(array_distinct(bind(sample_shingle_hashes, words(lower(text)))))
    return struct(hashes.alias("hashes"), xxhash64(text).alias("digest"))


def with_fingerprint(
    docs: DataFrame, scale: int = 8, shingle_size: int = 5
) -> DataFrame:
    """Add a `fingerprint` column for each full text, without a shuffle. Identical texts get identical fingerprints."""
    return docs.withColumn("fingerprint", fingerprint(col("text"), scale, shingle_size))


def merge(left: Column, right: Column) -> Column:
    """Return the union of two fingerprints. The digest is null because the result represents no single text."""
    hashes = sort_array(array_union(left["hashes"], right["hashes"]))
    return struct(hashes.alias("hashes"), lit(None).cast("long").alias("digest"))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`, from 0 to 1.

    If the `query` sketch is empty, return 1 for identical texts and 0 otherwise.
    """
    intersection_size = size(array_intersect(query["hashes"], reference["hashes"]))
    is_exact_match = (query["digest"] == reference["digest"]).eqNullSafe(True)
    return coalesce(
        try_divide(intersection_size, size(query["hashes"])),
        is_exact_match.cast("double"),
    )


def merge_sketches(fingerprints_df: DataFrame) -> DataFrame:
    """Merge all sketches from `with_fingerprint`, returning one row per `hash` so no task holds the full sketch."""
    return fingerprints_df.select(
        explode("fingerprint.hashes").alias("hash")
    ).distinct()


def estimate_containment(fingerprints_df: DataFrame, sketch_df: DataFrame) -> DataFrame:
    """Return each `doc_id` with its number of `hashes` and estimated `containment` in a `merge_sketches` result.

    Both inputs must use the same scale and shingle size. Rows with the same ID, including null, are treated
    as one document. Containment is null for documents with no hashes, and otherwise 0 if the sketch is empty.
    """
    hashes_df = fingerprints_df.select(
        "doc_id", explode_outer("fingerprint.hashes").alias("hash")
    ).distinct()
    joined_df = hashes_df.join(
        sketch_df.select("hash", lit(True).alias("found")), "hash", "left"
    )
    match_ratio = try_divide(count("found"), count("hash"))
    return joined_df.groupBy("doc_id").agg(
        count("hash").alias("hashes"), match_ratio.alias("containment")
    )


def format_fingerprint(value: Column) -> Column:
    """Format a fingerprint in hexadecimal as `digest:hash,hash,...`."""
    return concat(
        F.hex(value["digest"]),
        lit(":"),
        array_join(transform(value["hashes"], F.hex), ","),
    )
