"""Test Viterbi against brute force, and language identification on unseen texts in synthetic languages."""

from itertools import product
from random import Random

import numpy as np
import pytest

from ledgerloom.llm import languages, queries
from tests.llm.support import (
    SYLLABLES,
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)
from tests.support import to_multiset, read_input

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": ["schü", "pf", "zwei", "ß", "qui", "ux"],
    "cc": ["да", "не", "то", "ры", "жи"],
}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(1)
    labels = [*SYLLABLES_BY_LANGUAGE] * 10
    texts = [random_text(rng, 200, SYLLABLES_BY_LANGUAGE[lang]) for lang in labels]
    return languages.train(
        documents(
            spark,
            [*texts, None, "unlabelled", "123"],
            lang=[*labels, "aa", None, "digits"],
        )
    )


def test_viterbi_matches_brute_force_best_path():
    lengths = np.array([3, 0, 7, 1, 6, 7, 0, 2] * 4)
    scores = np.random.default_rng(1).normal(size=(lengths.sum(), 3)) * 2
    scores[::5, 1] = -np.inf
    offsets = lengths.cumsum()[:-1]
    for text_scores, actual_path in zip(
        np.split(scores, offsets),
        np.split(languages.viterbi(scores, lengths, 1.5), offsets),
    ):
        path_scores = {
            path: text_scores[range(len(text_scores)), path].sum()
            - 1.5 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=len(text_scores))
        }
        assert tuple(actual_path) == max(path_scores, key=path_scores.get)


def test_splits_mixed_text_into_spans_including_single_word_in_another_script(
    spark, profiles
):
    rng = Random(2)
    span_lengths = [("aa", 20), ("bb", 90), ("cc", 1), ("aa", 9)]
    expected_spans = [
        (lang, random_text(rng, num_words, SYLLABLES_BY_LANGUAGE[lang]))
        for lang, num_words in span_lengths
    ]
    text = "\U0001f600 " + ". ".join(span_text for _, span_text in expected_spans)
    row = (
        languages.identify_languages(documents(spark, ["", text]), profiles)
        .filter("doc_id = 1")
        .first()
    )
    assert [
        (span.lang, text[span.start : span.end]) for span in row.spans
    ] == expected_spans
    assert row.lang_pred == "bb" and 0.6 < row.score < 0.9


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, profiles):
    rows = languages.identify_languages(edge_case_documents(spark), profiles).collect()
    assert profiles.languages == tuple(SYLLABLES_BY_LANGUAGE) and len(rows) == len(
        edge_case_rows()
    )
    for row in rows:
        assert (
            (row.lang_pred in SYLLABLES_BY_LANGUAGE)
            == any(map(str.isalpha, row.text or ""))
            == (row.lang_pred != "und")
        )
        assert 0 <= row.score <= 1 and row.key == "extra"


def test_handles_empty_training_set_null_text_and_empty_input(spark, profiles):
    empty_profiles = languages.train(documents(spark, [], lang=[]))
    assert to_multiset(
        languages.identify_languages(documents(spark, ["kalo"]), empty_profiles),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}
    assert to_multiset(
        languages.identify_languages(documents(spark, [None]), profiles),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}
    assert languages.identify_languages(documents(spark, []), profiles).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, samples):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"]
        for row in read_input(samples / "sf0.01", "documents")
    }
    rows = (
        queries.document_languages(spark, str(samples / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        sum(row.lang_pred == lang_by_doc_id[row.doc_id] for row in rows)
        >= 0.95 * len(rows)
        > 0
    )
