"""Anomaly scores that rank ledger documents for audit against their company's other postings.

Each score is a relative surprisal in bits: 0 for the most likely value, plus 1 for each halving of the
likelihood. Scores of different aspects can therefore be compared and summed, as in the histogram-based
outlier score of Goldstein and Dengel (2012).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit, stddev_pop

from ledgerloom.functions.amounts import debit_amount, total
from ledgerloom.functions.predicates import all_not_null
from ledgerloom.ledger.audit import DOCUMENT_KEY
from ledgerloom.operators.execution import run_concurrently, materialize
from ledgerloom.operators.joins import join_null_safe

ASPECTS = ("account", "amount", "user", "timing")

# Each feature is (aspect, SQL for the context it is conditioned on, SQL for its value).
CATEGORICAL_FEATURES = (
    ("account", "'side'", "concat_ws(' ', gl_account, int(sign(amount)))"),
    ("user", "left(gl_account, 1)", "user_name"),
    ("timing", "'weekday'", "string(weekday(posting_date))"),
    ("timing", "'delay'", "string(int(asinh(datediff(posting_date, document_date))))"),
)

# Floor on the standard deviation of an account's log amounts, so a change to a fixed fee gets a finite score.
MIN_SPREAD = 0.5

# Log amounts are modelled as Student's t with five degrees of freedom. Under a normal distribution, a
# single outlier amount would dominate the document's score.
AMOUNT_SURPRISAL_SQL = "3 * log2(1 + pow((log_size - usual_size) / spread, 2) / 5)"


def score_documents(lines: DataFrame) -> DataFrame:
    """Return one row per document with a score for each aspect, their sum, and the highest-scoring aspect.

    A document's score for an aspect is the maximum over its lines.
    """
    lines = lines.filter(all_not_null(*DOCUMENT_KEY)).withColumn(
        "log_size", expr("ln(nullif(abs(amount), 0))")
    )
    categorical_surprisal, amount_stats = run_concurrently(
        lines.sparkSession,
        lambda: materialize(_compute_categorical_surprisal(lines)),
        lambda: materialize(_compute_amount_stats(lines)),
    )
    scored = join_null_safe(lines, amount_stats, ["company", "gl_account"], "left")
    terms_by_aspect = {aspect: [] for aspect in ASPECTS}
    for index, (aspect, context_sql, value_sql) in enumerate(CATEGORICAL_FEATURES):
        feature_surprisal = (
            categorical_surprisal.filter(col("habit") == index)
            .drop("habit")
            .withColumnRenamed("surprise", f"habit_{index}")
        )
        with_feature = scored.withColumns(
            {"context": expr(context_sql), "choice": expr(value_sql)}
        )
        scored = join_null_safe(
            with_feature, feature_surprisal, ["company", "context", "choice"], "left"
        )
        terms_by_aspect[aspect].append(f"habit_{index}")
    terms_by_aspect["amount"].append(AMOUNT_SURPRISAL_SQL)

    score_structs = ", ".join(
        f"struct({aspect}_score AS score, '{aspect}' AS aspect)" for aspect in ASPECTS
    )
    return (
        scored.groupBy(*DOCUMENT_KEY)
        .agg(
            F.min("posting_date").alias("posting_date"),
            count("*").alias("line_count"),
            total(debit_amount("amount")).alias("debit"),
            *(
                expr(
                    f"round(coalesce(max({' + '.join(terms)}), 0), 4) AS {aspect}_score"
                )
                for aspect, terms in terms_by_aspect.items()
            ),
        )
        .withColumn(
            "anomaly_score",
            F.round(expr(" + ".join(f"{aspect}_score" for aspect in ASPECTS)), 4),
        )
        .withColumn("main_reason", expr(f"greatest({score_structs}).aspect"))
    )


def _compute_categorical_surprisal(lines: DataFrame) -> DataFrame:
    """Compute each value's surprisal relative to the most frequent value per company, feature and context."""
    stack_args = ", ".join(
        f"{index}, {context_sql}, {value_sql}"
        for index, (_, context_sql, value_sql) in enumerate(CATEGORICAL_FEATURES)
    )
    counts = (
        lines.selectExpr(
            "company",
            f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (habit, context, choice)",
        )
        .groupBy("company", "habit", "context", "choice")
        .count()
    )
    max_count = "max(count) OVER (PARTITION BY company, habit, context)"
    return counts.withColumn("surprise", expr(f"log2({max_count} / count)")).drop(
        "count"
    )


def _compute_amount_stats(lines: DataFrame) -> DataFrame:
    return lines.groupBy("company", "gl_account").agg(
        avg("log_size").alias("usual_size"),
        greatest(stddev_pop("log_size"), lit(MIN_SPREAD)).alias("spread"),
    )
