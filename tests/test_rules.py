"""Test ordered rule matching against a pure-Python reference implementation."""

from collections import Counter
from random import Random

import pytest

from ledgerloom import schemas
from ledgerloom.billing import classification
from ledgerloom.operators import rules as rule_module
from ledgerloom.operators.rules import (
    LIST_CONDITIONS,
    RULES_PER_WORD,
    PREDICATE_TEMPLATES,
    RuleBook,
)
from tests.support import to_multiset, configured, make_df

CODES = ["1", "2", "10", "01", "", "it's"]
REGIONS = {("1", "MB"), ("1", "MN"), ("2", "MN"), ("", "MN"), (None, "MB")}


def rule_matches(rule: dict, line: dict) -> bool:
    line = {column: value or "" for column, value in line.items()}
    return (
        all(
            rule[condition] is None or line[column] in rule[condition]
            for condition, column in LIST_CONDITIONS.items()
        )
        and rule["except_company"] != line["company"]
        and line["customer"].startswith(rule["customer_prefix"] or "")
        and line["material"].startswith(rule["material_prefix"] or "")
        and (
            rule["customer_region"] is None
            or (line["customer"], rule["customer_region"]) in REGIONS
        )
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.mark.parametrize(
    "count", [0, 1, RULES_PER_WORD, RULES_PER_WORD + 1, 3 * RULES_PER_WORD + 5]
)
def test_first_matching_rule_applies_for_any_rule_count(spark, either_join, count):
    rng = Random(count)
    rules = [
        {
            "rule_id": rule_id,
            "rule_set": "unit",
            "rule_label": str(rule_id),
            **{
                condition: rng.choice([None, rng.sample([*CODES, None], 2)])
                for condition in LIST_CONDITIONS
            },
            **{
                condition: rng.choice([None] * 12 + CODES)
                for condition in PREDICATE_TEMPLATES
            },
            "customer_region": rng.choice([None, None, None, "MB", "MN"]),
        }
        for rule_id in range(count)
    ]
    lines = [
        {
            "billing_doc": str(i),
            **{
                column: rng.choice([*CODES, None])
                for column in rule_module.CONDITION_COLUMNS
            },
        }
        for i in range(1_000)
    ]
    matches_by_doc = {
        line["billing_doc"]: [
            rule["rule_id"] for rule in rules if rule_matches(rule, line)
        ]
        for line in lines
    }

    rules_df = make_df(spark, schemas.BILLING_RULES, *reversed(rules))
    lines_df = make_df(spark, schemas.BILLING_LINES, *lines)
    customer_rows = [
        {"customer": customer, "region": region} for customer, region in REGIONS
    ]
    customers_df = make_df(
        spark, schemas.CUSTOMER_MASTER, *customer_rows, *customer_rows
    )

    classified_df = classification.classify(
        lines_df, RuleBook.load(rules_df), customers_df
    )
    expected_labels = Counter(
        (doc, str(rule_ids[0]) if rule_ids else None)
        for doc, rule_ids in matches_by_doc.items()
    )
    assert to_multiset(classified_df, "billing_doc", "bu_detail") == expected_labels

    match_counts = Counter(
        rule_id for rule_ids in matches_by_doc.values() for rule_id in rule_ids
    )
    first_match_counts = Counter(
        rule_ids[0] for rule_ids in matches_by_doc.values() if rule_ids
    )
    coverage_df = classification.rule_coverage(lines_df, rules_df, customers_df)
    expected_coverage = Counter(
        (rule_id, match_counts[rule_id], first_match_counts[rule_id])
        for rule_id in range(count)
    )
    assert (
        to_multiset(coverage_df, "rule_id", "fit_count", "decided_count")
        == expected_coverage
    )


def test_equals_sign_preserves_original_code_even_if_null(spark):
    rule = {
        "rule_id": 1,
        "rule_set": "unit",
        "new_company": "=",
        "new_channel": "=",
        "new_division": "99",
    }
    rule_book = RuleBook.load(make_df(spark, schemas.BILLING_RULES, rule))
    lines_df = make_df(
        spark, schemas.BILLING_LINES, {"company": "1000", "division": "01"}
    )
    classified_df = classification.classify(
        lines_df, rule_book, make_df(spark, schemas.CUSTOMER_MASTER)
    )
    assert to_multiset(
        classified_df, "new_company", "new_channel", "new_division"
    ) == Counter([("1000", None, "99")])


def test_classifies_with_thousands_of_rules_without_inlining_customer_lists_in_plan(
    spark,
):
    single_customer_rules = [
        {"rule_id": i, "rule_set": "unit", "bu": str(i), "customers": [f"c{i}"]}
        for i in range(6_000)
    ]
    large_list_rule = {
        "rule_id": 6_000,
        "rule_set": "unit",
        "bu": "many",
        "customers": [f"c{i}" for i in range(20_000)],
    }
    segment_rule = {
        "rule_id": -1,
        "rule_set": "segment",
        "rule_label": "listed",
        "customers": ["c0", "c19999"],
    }
    rule_book = RuleBook.load(
        make_df(
            spark,
            schemas.BILLING_RULES,
            *single_customer_rules,
            large_list_rule,
            segment_rule,
        )
    )
    assert not any(rule.customers for rule in rule_book.unit.rules)
    lines_df = make_df(
        spark,
        schemas.BILLING_LINES,
        *({"customer": f"c{i}"} for i in (0, 5_999, 19_999, 20_000)),
    )
    classified_df = classification.classify(
        lines_df, rule_book, make_df(spark, schemas.CUSTOMER_MASTER)
    )
    expected = [("0", "listed"), ("5999", None), ("many", "listed"), (None, None)]
    assert to_multiset(classified_df, "bu", "segment") == Counter(expected)
