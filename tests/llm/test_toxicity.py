"""Test the toxicity classifier on unseen rows. The insults are made-up words."""

from collections import Counter
from random import Random

import pytest

from ledgerloom.llm import queries, toxicity
from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)
from tests.support import to_multiset, read_input

INSULTS = ["blarg", "snizzle", "grömp", "wug"]


def random_toxic_text(rng: Random, num_words: int) -> str:
    return " ".join(
        f"{random_text(rng, num_words // 3)} {rng.choice(INSULTS)}," for _ in range(3)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(1)
    duplicated_text = "harmless zebra crossing " + random_toxic_text(rng, 60)
    texts = [
        (
            random_toxic_text(rng, 60)
            if doc_id < 40
            else random_text(rng, rng.randint(5, 200))
        )
        for doc_id in range(240)
    ]
    texts += [f"{duplicated_text} {i}" for i in range(100)]
    label_rows = [(doc_id, int(not 40 <= doc_id < 240)) for doc_id in range(len(texts))]
    edge_case_labels = [(None, 1), (50, None), (0, 1), (1, 0), (340, 1), (999, 1)]
    return toxicity.train(
        documents(spark, [*texts, None]), labels(spark, label_rows + edge_case_labels)
    )


def test_classifies_unseen_texts_without_overfitting_to_near_duplicates(
    spark, classifier
):
    rng = Random(2)
    toxic_texts = [
        *(random_toxic_text(rng, 90) for _ in range(30)),
        "BLARG!! «Grömp»",
        random_text(rng, 3_000) + " wug blarg" * 300,
    ]
    clean_texts = [
        *(random_text(rng, 90) for _ in range(30)),
        "harmless zebra crossing " * 9,
        "blargish snizzles awug",
    ]
    scored_rows = (
        toxicity.score(documents(spark, toxic_texts + clean_texts), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )


def test_edge_case_rows_score_low_and_preserve_other_columns(spark, classifier):
    scored_df = toxicity.score(edge_case_documents(spark), classifier)
    low_score_df = scored_df.filter(
        "score BETWEEN 0 AND 0.49 AND predicted = 0 AND row = 'extra'"
    )
    assert to_multiset(low_score_df, "doc_id", "text") == Counter(edge_case_rows())


def test_predicts_non_toxic_without_training_rows(spark):
    empty_classifier = toxicity.train(documents(spark, []), labels(spark, []))
    assert to_multiset(
        toxicity.score(documents(spark, ["blarg", None]), empty_classifier), "predicted"
    ) == {0: 2}
    assert toxicity.score(documents(spark, []), empty_classifier).isEmpty()


def test_recall_and_specificity_on_held_out_sample_documents(spark, samples):
    label_by_doc_id = {
        row["doc_id"]: row["toxic"] for row in read_input(samples / "sf0.1", "labels")
    }
    scored_rows = (
        queries.toxicity_scores(spark, str(samples / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    confusion_matrix = Counter(
        (label_by_doc_id[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in label_by_doc_id
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 200 * confusion_matrix[0, 1]
    )
