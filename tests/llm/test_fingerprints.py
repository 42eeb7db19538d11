"""Tests that compare fingerprint sketches with exact shingle sets."""

from random import Random

import pytest
from pyspark.sql.functions import array, col

from ledgerloom.llm.fingerprints import (
    format_fingerprint,
    containment,
    estimate_containment,
    fingerprint,
    merge,
    merge_sketches,
    with_fingerprint,
)
from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def test_unscaled_sketch_has_one_hash_per_shingle_and_scaled_keeps_hashes_below_threshold(
    spark,
):
    fingerprinted_df = with_fingerprint(edge_case_documents(spark)).withColumn(
        "whole", fingerprint(col("text"), scale=1)
    )
    rows = fingerprinted_df.withColumn(
        "shown", format_fingerprint(col("fingerprint"))
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert (
        len({row.shown for row in rows})
        == len({(row.shown, row.text or "") for row in rows})
        == len(rows) - 3
    )
    for row in rows:
        assert len(row.whole.hashes) == len(shingles(row.text)) and row.score == "extra"
        assert row.fingerprint.hashes == [
            value for value in row.whole.hashes if value % 2**64 < 2**64 // 8
        ]
    assert with_fingerprint(documents(spark, [])).isEmpty()


def test_estimates_containment_for_unequal_text_lengths_and_merged_sketches(spark):
    rng = Random(1)
    shared_text = random_text(rng, 600)
    unique_text = random_text(rng, 600)
    texts = [
        (
            f"{shared_text} {unique_text}",
            f"{random_text(rng, 20_000)} {shared_text}",
            unique_text,
            shared_text,
        )
    ]
    short_fp, long_fp, unique_fp, shared_fp = (
        fingerprint(col(name)) for name in "abcd"
    )
    pairs = [
        (short_fp, long_fp),
        (long_fp, short_fp),
        (shared_fp, long_fp),
        (short_fp, merge(long_fp, unique_fp)),
    ]
    containment_scores = array(*(containment(*pair) for pair in pairs))
    (actual,) = (
        spark.createDataFrame(texts, list("abcd")).select(containment_scores).first()
    )
    assert actual == [
        pytest.approx(0.5, abs=0.12),
        pytest.approx(0.03, abs=0.01),
        1.0,
        pytest.approx(1, abs=0.03),
    ]


def test_unscaled_containment_in_merged_corpus_matches_exact_shingles(spark):
    longest_text = max((text or "" for _, text in edge_case_rows()), key=len)
    corpus = [None, "", "one", "ONE", longest_text[:9_000], longest_text[5_000:20_000]]
    corpus_shingles = set().union(*map(shingles, corpus))
    shingles_by_doc = {}
    for doc_id, text in edge_case_rows():
        shingles_by_doc.setdefault(doc_id, set()).update(shingles(text))
    expected = {
        (
            doc_id,
            len(doc_shingles),
            (
                len(doc_shingles & corpus_shingles) / len(doc_shingles)
                if doc_shingles
                else None
            ),
        )
        for doc_id, doc_shingles in shingles_by_doc.items()
    }

    fingerprinted_df = with_fingerprint(edge_case_documents(spark), scale=1)
    empty_df = with_fingerprint(documents(spark, []))
    corpus_sketch = merge_sketches(with_fingerprint(documents(spark, corpus), scale=1))
    assert (
        set(map(tuple, estimate_containment(fingerprinted_df, corpus_sketch).collect()))
        == expected
    )
    assert {
        row.containment
        for row in estimate_containment(
            fingerprinted_df, merge_sketches(empty_df)
        ).collect()
    } == {0, None}
    assert estimate_containment(empty_df, corpus_sketch).isEmpty()


def test_containment_falls_back_to_exact_match_for_empty_sketches(spark):
    pairs_df = spark.createDataFrame(
        [(None, ""), ("", "word"), (" ", " ")], "a string, b string"
    )
    containment_df = pairs_df.select(
        containment(fingerprint(col("a")), fingerprint(col("b"))).alias("share")
    )
    assert [row.share for row in containment_df.collect()] == [1, 0, 1]
