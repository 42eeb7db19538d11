"""Mix data sources to target weights using capped water-filling.

The budget is allocated in proportion to weight. A source whose allocation would exceed the maximum number
of epochs is capped, and the excess is redistributed among the other sources. Each document is then repeated
once per full epoch of its source, and seeded sampling selects the documents for the fractional epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.expressions import text_or_empty, words
from ledgerloom.operators.execution import materialize
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.ordering import with_running_sums


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add a `size` column with the word count, or 0 for null text."""
    return docs.withColumn("size", size(words(text_or_empty())).cast("long"))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    ranked_sources = with_running_sums(
        docs.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        {"place": lit(1)},
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked_sources.select(
        "source", weights[(col("place") - 1) % len(weight_cycle)].alias("weight")
    )


def fill(sources: DataFrame, budget: float | None, max_epochs: float) -> DataFrame:
    """Add each source's `target` size, computed from `weight` and `source_size` by capped water-filling.

    `sources` should be materialized: every iteration scans it and collects a single row of aggregates.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_capped_count = 0.0, -1
    while True:
        exceeds_cap = weight * level > cap
        aggregates = (
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, cap)),
            F.sum(when(~exceeds_cap, weight)),
            F.sum("source_size"),
        )
        capped_count, capped_size, uncapped_weight, total_size = sources.select(
            *aggregates
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = (
            (total_size if budget is None else budget) - (capped_size or 0)
        ) / uncapped_weight
        prev_capped_count = capped_count


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "size")


def compute_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, the source's `target` and `copies` to rows with `doc_id`, `source` and `size`.

    `weights` has `source` and `weight` columns; `budget` defaults to the total size. The fractional epoch
    is filled with documents in seeded hash order, so each source is within half a document of its target,
    regardless of partitioning. Duplicate rows are sampled together. A null source is treated as its own
    source, and a null size as 0. A source with no weight or no words gets zero copies. If the budget
    exceeds the sum of the caps, every weighted source is limited to its cap.
    """
    hashed_sizes = docs.select(
        "source",
        _sampling_hash(seed).alias("draw"),
        coalesce("size", lit(0)).alias("size"),
    )
    hashed_sizes = materialize(
        hashed_sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    sources = (
        hashed_sizes.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.max("weight"), lit(0.0)).alias("weight"),
        )
        .filter(col("source_size").isNotNull())
    )
    epochs = expr("coalesce(floor(try_divide(target, source_size)), 0)")
    targets = fill(materialize(sources), budget, max_epochs).withColumn(
        "epochs", epochs
    )

    cumulative_sizes = with_running_sums(
        hashed_sizes, ["source"], ["draw"], {"queued": col("size")}
    )
    in_partial_epoch = expr("queued - size / 2 < target - epochs * source_size")
    plans = (
        join_null_safe(cumulative_sizes, targets, ["source"])
        .groupBy("source", "source_size", "target", "epochs")
        .agg(F.max(when(in_partial_epoch, col("draw"))).alias("last_draw"))
    )
    # Pack the plan into a struct named after the output column to avoid collisions with input columns.
    plan = col("copies")
    plans = materialize(plans).select(struct("*").alias("copies"))
    docs_with_plan = docs.drop("copies").join(
        plans, col("source").eqNullSafe(plan["source"]), "left"
    )
    copies = plan["epochs"] + (_sampling_hash(seed) <= plan["last_draw"]).eqNullSafe(
        True
    ).cast("long")
    return docs_with_plan.withColumns(
        {"source_size": plan["source_size"], "target": plan["target"], "copies": copies}
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of a `compute_mix` result `copies` times, adding a 1-based `epoch` column."""
    return mixed_docs.withColumn(
        "epoch", explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    )
