"""Allow or block pages by URL, using rule sets of any size.

A match key is the host with its labels reversed, followed by the path. A rule matches exactly the keys that
have its key as a prefix, and those form one interval in sort order. Rules and URLs are range-partitioned on
the same boundaries and sorted together; a sweep line then tracks the stack of nested intervals open at each URL.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
)

from ledgerloom.llm.batches import sample, get_shuffle_partitions
from ledgerloom.llm.expressions import ascii_lower, bucket_index
from ledgerloom.operators.execution import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 8


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Parse `url` into `host` (ASCII-lowercased) and `path` columns. Both are empty if it is null or has no `://`."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": host, "path": path}).withColumn(
        "host", ascii_lower(col("host"))
    )


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _match_key(depth: Column) -> Column:
    """Build a key from the last `depth` labels of `host`, reversed, and `path`. Hosts never contain the `/` separator."""
    return concat(
        array_join(F.slice(_reversed_host_labels(), 1, depth), "."), lit("/"), "path"
    ).cast("binary")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan rules and URLs in key order, yielding each matched URL with its longest-prefix rule."""
    stack: list[tuple[bytes, dict]] = []
    for batch in batches:
        matched_indices, matched_rules = [], []
        for row_index, (key, rule) in enumerate(
            zip(batch["key"].to_pylist(), batch["rule"].to_pylist())
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule:
                stack.append((key, rule))
            elif stack:
                matched_indices.append(row_index)
                matched_rules.append(stack[-1][1])
        matched_urls = batch.select(["host", "path"]).take(
            pa.array(matched_indices, pa.int64())
        )
        yield matched_urls.append_column(
            "rule", pa.array(matched_rules, batch["rule"].type)
        )


def _resolve_rule_per_key(rules: DataFrame) -> DataFrame:
    """Return the highest-precedence valid `rule` for each `key`, as a struct that sorts by precedence."""
    rules = rules.filter(
        col("host").isNotNull() & col("verdict").isin("allow", "block")
    )
    rules = rules.withColumns(
        {"host": ascii_lower(col("host")), "path": coalesce("path", lit(""))}
    )
    name = concat("host", "path")
    depth = size(_reversed_host_labels())
    rule = struct(
        length(name).alias("length"),
        depth.alias("depth"),
        "verdict",
        name.alias("name"),
    )
    return rules.groupBy(_match_key(depth).alias("key")).agg(F.max(rule).alias("rule"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the winning `rule` (null if none matches) and `verdict` to rows with a `url`.

    `rules` has `host`, `path` and `verdict` (`allow` or `block`). A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, then the host with more
    labels, then `block`. Unmatched pages get the `default` verdict. A rule with a null path matches every
    path; rules with a null host or an invalid verdict are ignored. Each distinct host and path is evaluated
    once, and no broadcast join is forced.
    """
    pages = with_host_and_path(pages.drop("rule"))
    keyed_rules = materialize(_resolve_rule_per_key(rules))
    # Each URL needs one probe key per distinct host depth (number of labels) in the rules.
    depths = lit(
        sorted(
            depth for (depth,) in keyed_rules.select("rule.depth").distinct().collect()
        )
    ).cast("array<int>")
    urls_by_depth = (
        pages.select("host", "path").distinct().withColumn("depth", explode(depths))
    )
    probes = urls_by_depth.filter(col("depth") <= size(_reversed_host_labels()))
    probes = materialize(
        probes.select("host", "path", _match_key(col("depth")).alias("key"))
    )

    # Range-partition URLs by key and host to avoid skew when many hosts share one key.
    key = col("key")
    partition_key = concat(key, lit(b"\x00"), coalesce("host", lit("")).cast("binary"))
    partition_keys = probes.unionByName(keyed_rules, allowMissingColumns=True).select(
        partition_key.alias("place")
    )
    sampled_keys = sample(
        partition_keys,
        "place",
        get_shuffle_partitions(pages) * RANGES_PER_TASK * SAMPLES_PER_RANGE,
        partition_keys.count(),
    )
    boundaries = sorted(
        {
            bytes(prefix)
            for (prefix,) in sampled_keys.select(substring("place", 1, 256)).collect()
        }
    )
    boundaries = boundaries[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    # 0xFF never occurs in UTF-8, so a rule's key followed by 0xFF is an upper bound for all keys with that prefix.
    rule_ranges = sequence(
        bucket_index(key, boundaries, "binary"),
        bucket_index(concat(key, lit(b"\xff")), boundaries, "binary"),
    )
    matches = (
        probes.withColumn("range", bucket_index(partition_key, boundaries, "binary"))
        .unionByName(
            keyed_rules.withColumn("range", explode(rule_ranges)),
            allowMissingColumns=True,
        )
        .repartition("range")
        .sortWithinPartitions("range", "key", col("rule").isNull())
        .mapInArrow(
            _sweep, f"host string, path string, rule {dict(keyed_rules.dtypes)['rule']}"
        )
    )
    best_matches = materialize(
        matches.groupBy("host", "path").agg(F.max("rule").alias("rule"))
    )

    # Pack the match into a struct named after the output column to avoid collisions with input columns.
    rule = col("rule")
    rule_lookup = best_matches.select(
        struct("host", "path", "rule.name", "rule.verdict").alias("rule")
    )
    pages_with_rule = pages.join(
        rule_lookup,
        (col("host") == rule["host"]) & (col("path") == rule["path"]),
        "left",
    )
    return pages_with_rule.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], lit(default))}
    )
