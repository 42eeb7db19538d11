"""Classify invoice lines into business units.

The legal entity that issues an invoice is not always the business unit that earned the revenue. Ordered
rules assign the unit and restate company, channel and division. A line with no restated company is not
revenue; if its rule also sets a reject reason, the line is rejected and needs manual review.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    posexplode,
    when,
)

from ledgerloom import schemas
from ledgerloom.functions.amounts import cast_to_total_type, null_to_zero
from ledgerloom.functions.codes import sql_in
from ledgerloom.operators.conform import align_to_schema, union_batches
from ledgerloom.operators.execution import materialize
from ledgerloom.operators.rules import RESTATED_CODE_COLUMNS, RuleBook

# Sentinel that a rule uses in place of a code to keep the line's original value.
KEEP_ORIGINAL = "="


def _join_lookups(
    lines: DataFrame, rules: RuleBook, customer_master: DataFrame
) -> DataFrame:
    """Add the rules that list each line's customer and profit centre, and the customer's master data regions.

    The lookup is materialized first so that Spark knows its size and only shuffles the lines if it is too
    large to broadcast.
    """
    regional_customers = customer_master.filter(sql_in("region", rules.regions))
    entries = union_batches(
        rules.listed(),
        regional_customers.selectExpr(
            "'customer' AS code", "customer AS value", "region"
        ),
    )
    rule_bitmasks = expr(
        "map_from_entries(collect_list(IF(word IS NULL, NULL, struct(word, bits)))) AS rules"
    )
    lookup = materialize(
        entries.groupBy("code", "value").agg(
            rule_bitmasks, collect_set("region").alias("regions")
        )
    )
    for join_key, lookup_columns in {
        "customer": ("rules", "regions"),
        "profit_center": ("rules",),
    }.items():
        key_lookup = lookup.filter(lookup.code == join_key).selectExpr(
            "value", *(f"{name} AS {join_key}_{name}" for name in lookup_columns)
        )
        lines = lines.join(
            key_lookup, expr(f"coalesce({join_key}, '') = value"), "left"
        ).drop("value")
    return lines


def _apply_restatement_rules(
    lines: DataFrame, rules: RuleBook, customer_master: DataFrame
) -> DataFrame:
    decision = rules.unit.decide(
        "bu", "rule_label", *RESTATED_CODE_COLUMNS.values(), "reject_reason"
    )
    restated_columns = {
        restated: expr(f"IF({restated} = '{KEEP_ORIGINAL}', {original}, {restated})")
        for original, restated in RESTATED_CODE_COLUMNS.items()
    }
    # Expand the struct with a generator so Spark does not inline the rule expression into every downstream
    # filter and join.
    return (
        _join_lookups(lines, rules, customer_master)
        .select("*", inline(array(decision)))
        .withColumns(restated_columns)
        .withColumnRenamed("rule_label", "bu_detail")
    )


def classify(
    lines: DataFrame, rules: RuleBook, customer_master: DataFrame
) -> DataFrame:
    """Add `bu`, `bu_detail`, the restated codes, `reject_reason` and `segment`. No rows are dropped or duplicated."""
    labelled = _apply_restatement_rules(lines, rules, customer_master).withColumn(
        "segment", rules.segment.decide("rule_label")["rule_label"]
    )
    return labelled.drop("customer_rules", "customer_regions", "profit_center_rules")


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return rejected lines with their original codes, reject reason and invoice identifiers."""
    return align_to_schema(
        classified.filter("reject_reason IS NOT NULL"), schemas.BILLING_REJECTS
    )


def rule_coverage(
    lines: DataFrame, rule_table: DataFrame, customer_master: DataFrame
) -> DataFrame:
    """Count the lines each rule matches (`fit_count`) and matches first (`decided_count`).

    A rule that matches lines but is never the first match is shadowed by earlier rules.
    """
    rules = RuleBook.load(rule_table)
    usage = _aggregate_rule_usage(
        _apply_restatement_rules(lines, rules, customer_master), rules
    )
    return rule_table.join(usage, "rule_id", "left").select(
        "rule_id",
        "rule_set",
        null_to_zero("fit_count").alias("fit_count"),
        null_to_zero("decided_count").alias("decided_count"),
        cast_to_total_type(null_to_zero("decided_amount")).alias("decided_amount"),
    )


def _aggregate_rule_usage(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Aggregate usage per rule, pre-aggregating lines that match the same rules so that few rows are exploded."""
    segment_matches = when(col("new_company").isNotNull(), rules.segment.fitting())
    ids_per_rule_set = explode(
        array(rules.unit.ids_of("units"), rules.segment.ids_of("segments"))
    )
    return (
        lines.groupBy(
            rules.unit.fitting().alias("units"), segment_matches.alias("segments")
        )
        .agg(count("*").alias("lines"), F.sum("amount_payable").alias("amount"))
        .select("lines", "amount", ids_per_rule_set.alias("ids"))
        .select("lines", "amount", posexplode("ids").alias("rank", "rule_id"))
        .groupBy("rule_id")
        .agg(
            expr("sum(lines) AS fit_count"),
            expr("sum(lines) FILTER (WHERE rank = 0) AS decided_count"),
            expr("sum(amount) FILTER (WHERE rank = 0) AS decided_amount"),
        )
    )
