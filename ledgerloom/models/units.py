"""Business unit suggestions for lines the rules reject, trained on the lines they classified.

The model counts business units under several feature combinations, from all six features down to none.
Each line gets the unit of its highest-confidence combination, so a line with an unseen value falls back
to the combinations that omit that feature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ledgerloom.operators.joins import join_aggregated

FEATURES = (
    "company",
    "channel",
    "division",
    "sales_office",
    "profit_center",
    "customer",
)

FEATURE_COMBINATIONS = (
    (),
    ("company",),
    ("profit_center",),
    ("company", "division"),
    ("company", "channel", "division"),
    ("company", "channel", "customer"),
    ("company", "channel", "division", "sales_office"),
    ("company", "channel", "division", "customer"),
    FEATURES,
)


def _explode_contexts() -> Column:
    """Explode to one row per feature combination, with a JSON `context` key of its index and feature values."""
    context_args = (
        ", ".join([f"'{index}'", *features])
        for index, features in enumerate(FEATURE_COMBINATIONS)
    )
    return expr(
        f"explode(array({', '.join(f'to_json(array({args}))' for args in context_args)})) AS context"
    )


def fit(classified: DataFrame, smoothing: float = 0.25) -> DataFrame:
    """Return each context's most frequent unit and its share of lines, adding `smoothing` to the denominator."""
    return (
        classified.filter("bu IS NOT NULL")
        .groupBy(*FEATURES, "bu")
        .count()
        .select(_explode_contexts(), "bu", "count")
        .groupBy("context", "bu")
        .agg(F.sum("count").alias("lines"))
        .groupBy("context")
        .agg(
            expr("max(struct(lines, bu)).bu AS suggested_bu"),
            (F.max("lines") / (F.sum("lines") + smoothing)).alias("confidence"),
        )
    )


def suggest_business_units(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add `suggested_bu` and `confidence` to the distinct rows of `df`, using only the `FEATURES` columns."""
    return (
        join_aggregated(df.select("*", _explode_contexts()), model, ["context"])
        .groupBy(*df.columns)
        .agg(F.max(struct("confidence", "suggested_bu")).alias("best"))
        .selectExpr(
            *df.columns,
            "best.suggested_bu",
            "coalesce(best.confidence, 0D) AS confidence",
        )
    )
