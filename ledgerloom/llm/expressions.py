"""Column expressions shared by the corpus operators."""

import base64
import json
import string
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    flatten,
    from_json,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Return a null-safe key that is equal for rows with the same ID and text. It sorts by ID, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("anonymous"), doc_id, xxhash64("text").alias("text_hash")
    )


def bind(func: Callable[..., Column], *values: Column) -> Column:
    """Return `func(*values)`, evaluating each value only once.

    Spark would otherwise re-evaluate a value at every reference inside a lambda.
    """
    if not values:
        return func()
    # Aggregating an empty array passes the initial value straight to the finish function.
    # Unlike `transform`, this does not allocate an array per call.
    first, *rest = values
    return aggregate(
        array(), first, lambda acc, _: acc, lambda acc: bind(partial(func, acc), *rest)
    )


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal that is sent to the JVM in one call and constant-folded. Bytes become `binary`.

    Use `bind` to pass it into a lambda: for in-memory rows, Spark evaluates it at every reference before
    constant folding runs.
    """
    return from_json(
        lit(json.dumps(value, default=lambda data: base64.b64encode(data).decode())),
        data_type,
    )


def bucket_index(value: Column, boundaries: Sequence, data_type: str) -> Column:
    """Count the sorted `boundaries` that are less than `value`, using binary search. Returns 0 for null."""
    boundary_array = large_literal(list(boundaries), f"array<{data_type}>")
    steps = large_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def search_step(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), search_step)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, in blocks of about sqrt(n) to keep long arrays cheap."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0), lambda acc, x: acc + x)

    def scan_block(block: Column, offset: Column) -> Column:
        return transform(
            block, lambda _, index: offset + array_sum(F.slice(block, 1, index + 1))
        )

    def scan_array(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        starts = sequence(lit(0), size(values), block_size)
        return flatten(
            transform(
                starts,
                lambda i: bind(
                    scan_block,
                    F.slice(values, i + 1, block_size),
                    array_sum(F.slice(values, 1, i)),
                ),
            )
        )

    return bind(scan_array, numbers)


def to_hex64(value: Column) -> Column:
    """Format a long as an unsigned, 16-digit lowercase hexadecimal string."""
    return lpad(lower(F.hex(value)), 16, "0")
