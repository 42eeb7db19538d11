"""Test URL rule matching against a brute-force check of every rule on every URL. All URLs are synthetic."""

import re
from collections import Counter
from random import Random

from ledgerloom.llm import urls
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset

RULE_SCHEMA = "host string, path string, verdict string"


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + prefix), domain.count("."), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def pages(spark, page_urls):
    return with_conflicting_columns(
        spark.createDataFrame([(url,) for url in page_urls], "url string")
    )


def test_longest_match_takes_precedence_among_nested_rules(spark):
    rng = Random(1)

    def random_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_segments: int) -> str:
        return "".join(
            rng.choices(
                ["/", "/a", "/ab", "/é", "/\x00"], k=rng.randint(0, max_segments)
            )
        )

    rules = [
        (random_host(3), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    page_urls = [
        f"https://{random_host(5)}{random_path(4)}{rng.choice(['', '?q=/a', '#/b'])}"
        for _ in range(2_000)
    ]
    page_urls += [None, "", "a.b/a", "://", "x://A.B/A", "x://É/"]
    page_urls += ["x://a:80/a", "x://a./", "x://b?y://a/", "x://a/\n/a"]
    page_urls += ["http://a.a/a"] * 1_000 + [
        "http://" + "a." * 5_000 + "b" + "/a" * 50_000
    ]
    edge_case_rules = [
        (None, "/", "block"),
        ("a", "/a/a/a/a/a", None),
        ("A:80", None, "block"),
    ]
    verdicts_df = urls.apply_url_rules(
        pages(spark, page_urls),
        spark.createDataFrame(rules + edge_case_rules, RULE_SCHEMA),
    )
    expected = Counter(
        reference_verdict(url, [*rules, ("a:80", "", "block")]) for url in page_urls
    )
    assert (
        to_multiset(
            verdicts_df.filter("key = 'extra'"),
            "url",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    verdicts_df = urls.apply_url_rules(
        pages(spark, ["http://a/"]),
        spark.createDataFrame([], RULE_SCHEMA),
        default="block",
    )
    assert to_multiset(verdicts_df, "rule", "verdict") == {(None, "block"): 1}
    assert urls.apply_url_rules(
        pages(spark, []), spark.createDataFrame([("a", "/", "block")], RULE_SCHEMA)
    ).isEmpty()
