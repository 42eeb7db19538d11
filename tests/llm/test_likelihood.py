"""Test lattice probabilities against a brute-force enumeration of all segmentations."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm import likelihood, queries
from ledgerloom.llm.batches import resolve_tokenizer_path
from tests.llm.support import documents, edge_case_documents, edge_case_rows
from tests.support import assert_same_rows

WEIGHTS = {bytes([byte]): 0.1 for byte in range(256) if byte not in b"\t\n\x0b\x0c\r"}
WEIGHTS |= {
    b" ka": 9,
    b"ka": 5,
    b"lo": 4,
    b"al": 3,
    b" two": 7,
    b"ren": 2,
    b"an": 6,
    "é".encode(): 1,
}
PRIOR = {b"": likelihood.END_PRIOR} | {
    piece: (1 - likelihood.END_PRIOR) * weight / sum(WEIGHTS.values())
    for piece, weight in WEIGHTS.items()
}


@cache
def segmentations(spelt: bytes) -> list[list[bytes]]:
    prefixes = [
        spelt[:end] for end in range(1, len(spelt) + 1) if spelt[:end] in WEIGHTS
    ]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in segmentations(spelt[len(prefix) :])
        ]
        if spelt
        else [[]]
    )


def segmentation_probabilities(
    token: bytes, probabilities: dict
) -> list[tuple[list[bytes], float]]:
    paths = segmentations(b" " + token) if token else [[b""]]
    return [(path, math.prod(map(probabilities.get, path))) for path in paths]


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


@pytest.mark.parametrize("max_broadcast", [0, 50])
def test_scores_equal_sum_over_all_segmentations(spark, max_broadcast):
    token_counts = Counter(
        token
        for doc_id, text in edge_case_rows()
        if doc_id and doc_id != 6
        for token in tokens(text)
    )
    piece_counts = Counter()
    for token, count in token_counts.items():
        weighted_paths = segmentation_probabilities(token, PRIOR)
        for path, weight in weighted_paths:
            for piece in path:
                piece_counts[piece] += (
                    count
                    * weight
                    / sum(path_weight for _, path_weight in weighted_paths)
                )
    adapted_probs = {
        piece: (prior + piece_counts[piece] / piece_counts.total()) / 2
        for piece, prior in PRIOR.items()
    }
    total_tokens = token_counts.total()

    def expected_row(doc_id: int | None, text: str | None) -> tuple:
        doc_counts = Counter(tokens(text)).items()
        baseline = sum(
            n
            * math.log10(
                (token_counts[token] + 0.5)
                / (total_tokens + 0.5 * (len(token_counts) + 1))
            )
            for token, n in doc_counts
        )
        score = sum(
            n
            * math.log10(
                sum(
                    weight
                    for _, weight in segmentation_probabilities(token, adapted_probs)
                )
            )
            for token, n in doc_counts
        )
        return (
            doc_id,
            len(tokens(text)),
            sum(n for token, n in doc_counts if token_counts[token]),
            baseline,
            score,
            total_tokens,
        )

    is_training = ~col("doc_id").isin(0, 6)
    model = likelihood.build_piece_model(WEIGHTS)
    scored_df = likelihood.score(
        edge_case_documents(spark), model, is_training, max_broadcast=max_broadcast
    )
    assert_same_rows(
        scored_df.collect(), (expected_row(*row) for row in edge_case_rows())
    )


def test_falls_back_to_vocabulary_prior_without_training_rows(spark):
    model = likelihood.build_piece_model(WEIGHTS)
    (row,) = likelihood.score(documents(spark, [None]), model, lit(False)).collect()
    assert tuple(row) == (
        0,
        1,
        0,
        0.0,
        pytest.approx(math.log10(likelihood.END_PRIOR)),
        0,
    )
    assert likelihood.score(documents(spark, []), model, lit(True)).isEmpty()


def test_pretrained_vocabulary_scores_real_words_higher_and_does_not_underflow():
    model = likelihood.load_model(resolve_tokenizer_path(queries.SENTENCEPIECE_FILE))
    word_score, shuffled_score, long_score = likelihood.score_words(
        model, pa.array(["because", "csbeeua", "xq" * 5_000])
    )
    assert (
        np.exp(model.log_probs).sum() == pytest.approx(1)
        and 0 > word_score > shuffled_score > long_score > -np.inf
    )
