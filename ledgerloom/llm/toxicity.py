"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and another on non-toxic text. Each short window of a
document is compressed with both, and scores one hit per calibrated number of bytes that the toxic
dictionary saves. A logistic regression on the hit and window counts produces the score.

Toxic documents consist mostly of non-toxic words, so the signal is only a few bytes. Two measures keep the
noise below that. First, each word is hashed to an eight-byte code before compression, so matches cover
whole words or phrases rather than word fragments. Second, each dictionary is trained on the words that
discriminate its class, whereas zstandard's built-in trainer would keep content that is frequent in both.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
)

from ledgerloom.llm.batches import (
    limit_arrow_batch_size,
    splitmix64_finalise,
    lengths_to_offsets,
    positions_within_runs,
    release_memory,
    sample,
    iter_text_slices,
)

WINDOW_WORDS = 12
# zstandard stores barely compressible blocks raw. Prefixing this many zero codes ensures every window is compressed.
PRIMER_WORDS = 4
DICTIONARY_WORDS = 8_000
# A word is discriminative only if its rate in one class is at least this multiple of its rate in the other.
MIN_RATIO = 20.0
SAVINGS_THRESHOLDS = range(1, 8)
NUM_FOLDS = 5
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Classifier:
    """A trained model: two compression dictionaries, the bytes a window must save per hit, and regression weights."""

    toxic: bytes
    ordinary: bytes
    min_saving: int = 1
    weights: tuple[float, ...] = (-3.0, 0.0, 0.0)


def _encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as an array of 64-bit word hashes, ignoring case and punctuation."""
    text_bytes = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join(text_bytes) + b"   ", np.uint8)
    in_word = IS_WORD_BYTE[data]
    # UTF-8 lead bytes: C2 for Latin-1 symbols, E2 for general punctuation, E3 and above for scripts without spaces.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    is_word_start = in_word & ~np.roll(in_word, 1) | (data >= 0xE3)

    word_bytes = data[in_word]
    word_starts = np.flatnonzero(is_word_start[in_word])
    positions = positions_within_runs(np.diff(word_starts, append=len(word_bytes)))
    multipliers = splitmix64_finalise(
        np.arange(1, positions.max(initial=0) + 2, dtype=np.uint64)
    )
    word_hashes = splitmix64_finalise(
        np.add.reduceat(multipliers[positions] * word_bytes, word_starts)
    )
    return np.split(
        word_hashes,
        np.searchsorted(
            np.flatnonzero(is_word_start),
            lengths_to_offsets([len(text) + 1 for text in text_bytes])[1:-1],
        ),
    )


def _build_windows(
    texts: Sequence[np.ndarray],
) -> tuple[zstandard.BufferWithSegments, np.ndarray]:
    """Split encoded texts into zero-prefixed windows. Return the window buffer and the window count per text."""
    lengths = np.array([len(text) for text in texts])
    window_counts = np.maximum(1, -(-lengths // WINDOW_WORDS))
    window_indices, positions = np.divmod(positions_within_runs(lengths), WINDOW_WORDS)
    windows = np.zeros(
        (window_counts.sum(), PRIMER_WORDS + WINDOW_WORDS + 2), np.uint64
    )
    windows[
        window_indices + np.repeat(lengths_to_offsets(window_counts)[:-1], lengths),
        PRIMER_WORDS + positions,
    ] = np.concatenate(texts)
    segments = (
        np.column_stack([np.arange(len(windows)), np.ones(len(windows), np.int64)])
        * windows[0].nbytes
    )
    return (
        zstandard.BufferWithSegments(windows.tobytes(), segments.tobytes()),
        window_counts,
    )


def _compressed_lengths(
    windows: zstandard.BufferWithSegments, dictionary_bytes: bytes
) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes + b"\xff" * 16, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(
        map(len, compressor.multi_compress_to_buffer(windows)), np.int32, len(windows)
    )


def _count_hits(
    classifier: Classifier, texts: Sequence[np.ndarray], thresholds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit count at each of the `thresholds` (bytes saved per hit), and its window count."""
    windows, window_counts = _build_windows(texts)
    bytes_saved = _compressed_lengths(
        windows, classifier.ordinary
    ) - _compressed_lengths(windows, classifier.toxic)
    return (
        np.add.reduceat(
            np.maximum(bytes_saved, 0)[:, None] // np.array(thresholds),
            lengths_to_offsets(window_counts)[:-1],
        ),
        window_counts,
    )


def _build_features(hits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(hits)), np.log1p(hits), np.log1p(window_counts / 64)]
    )


def _predict_probability(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(features @ np.asarray(weights) / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.02
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularised logistic regression with Newton's method. Return the log loss and the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = _predict_probability(features, weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - l2_penalty * weights
        )
    margins = np.where(labels, 1, -1) * (features @ weights)
    return float(np.logaddexp(0, -margins).sum()), tuple(weights.tolist())


def _train_dictionary(
    class_texts: Sequence[np.ndarray], other_texts: Sequence[np.ndarray]
) -> bytes:
    """Train the dictionary for one class, given the distinct words of each example in both classes.

    A word is selected if its association with the class is significant after correcting for the number of
    candidates. Selection is then repeated on the examples with few matches so far, to find rarer words.
    """
    other_words, other_counts = np.unique(
        np.concatenate(other_texts), return_counts=True
    )
    selected_words = np.empty(0, np.uint64)
    while class_texts and len(selected_words) < DICTIONARY_WORDS:
        candidates, class_freq = np.unique(
            np.concatenate(class_texts), return_counts=True
        )
        other_indices = np.minimum(
            np.searchsorted(other_words, candidates), len(other_words) - 1
        )
        other_freq = np.where(
            other_words[other_indices] == candidates, other_counts[other_indices], 0
        )
        # Under the null hypothesis, rare words follow the class's share of words, and frequent ones its share of texts.
        expected_rate = max(
            class_freq.sum() / (class_freq.sum() + other_counts.sum()),
            len(class_texts) / (len(class_texts) + len(other_texts)),
        )
        observed_rate = class_freq / (class_freq + other_freq)
        log_likelihood_ratio = class_freq * np.log(
            observed_rate / expected_rate
        ) + other_freq * np.log((1 - observed_rate + 1e-12) / (1 - expected_rate))
        is_discriminative = (
            log_likelihood_ratio >= np.log(5 * (class_freq > 1).sum() + 5)
        ) & (class_freq * (1 - expected_rate) >= MIN_RATIO * other_freq * expected_rate)
        new_indices = np.flatnonzero(
            is_discriminative & (class_freq > 1) & ~np.isin(candidates, selected_words)
        )
        if not len(new_indices):
            break
        selected_words = np.concatenate(
            [
                selected_words,
                candidates[
                    new_indices[
                        np.argsort(-log_likelihood_ratio[new_indices], kind="stable")
                    ]
                ],
            ]
        )
        match_counts = np.add.reduceat(
            np.isin(np.concatenate(class_texts), selected_words),
            lengths_to_offsets([len(text) for text in class_texts])[:-1],
        )
        class_texts = [
            text for text, count in zip(class_texts, match_counts) if count < 3
        ]
    return selected_words[:DICTIONARY_WORDS].tobytes()


def _train_dictionaries(
    toxic_texts: Sequence[np.ndarray], non_toxic_texts: Sequence[np.ndarray]
) -> Classifier:
    return Classifier(
        _train_dictionary(toxic_texts, non_toxic_texts),
        _train_dictionary(non_toxic_texts, toxic_texts),
    )


def _drop_near_duplicates(texts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Drop empty texts and near-duplicates of earlier texts. Duplicates would make any word look discriminative."""
    seen_hashes, unique_texts = set(), []
    for text in filter(len, texts):
        sketch = np.unique(
            splitmix64_finalise(
                text
                + splitmix64_finalise(
                    np.roll(text, 1) + splitmix64_finalise(np.roll(text, 2))
                )
            )
        )[:16].tolist()
        if 2 * len(seen_hashes.intersection(sketch)) <= len(sketch):
            unique_texts.append(text)
            seen_hashes.update(sketch)
    return unique_texts


def _fit(
    toxic_texts: Sequence[np.ndarray],
    non_toxic_texts: Sequence[np.ndarray],
    prior_odds: float,
) -> Classifier:
    """Train the dictionaries on all examples, and calibrate the classifier on out-of-fold hit counts.

    `prior_odds` are the odds of a toxic label before sampling balanced the classes.
    """
    texts_by_class = [
        _drop_near_duplicates(toxic_texts),
        _drop_near_duplicates(non_toxic_texts),
    ]
    if min(map(len, texts_by_class)) < NUM_FOLDS:
        return Classifier(b"", b"")
    distinct_words = [[np.unique(text) for text in texts] for texts in texts_by_class]
    fold_results = []
    for fold in range(NUM_FOLDS):
        fold_classifier = _train_dictionaries(
            *(
                [text for i, text in enumerate(texts) if i % NUM_FOLDS != fold]
                for texts in distinct_words
            )
        )
        for label, texts in zip((1, 0), texts_by_class):
            held_out_texts = texts[fold::NUM_FOLDS]
            fold_results.append(
                (
                    *_count_hits(fold_classifier, held_out_texts, SAVINGS_THRESHOLDS),
                    np.full(len(held_out_texts), label),
                )
            )
    hits, window_counts, labels = map(np.concatenate, zip(*fold_results))
    candidate_models = [
        (
            *_fit_logistic_regression(
                _build_features(threshold_hits, window_counts), labels
            ),
            threshold,
        )
        for threshold_hits, threshold in zip(hits.T, SAVINGS_THRESHOLDS)
    ]
    _, (bias, *coefficients), min_saving = min(candidate_models)
    bias += float(np.log(prior_odds * len(non_toxic_texts) / len(toxic_texts)))
    return replace(
        _train_dictionaries(*distinct_words),
        min_saving=min_saving,
        weights=(bias, *coefficients),
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_bytes: int = 16 << 20,
) -> Classifier:
    """Train a classifier on the documents that appear in `labels` (`doc_id`, and `toxic` as 0 or 1).

    Each class is sampled by hash to at most `max_examples` untruncated texts and `max_bytes` bytes.
    Rows with a null id, label or text are ignored, and an id with conflicting labels counts as toxic. If
    either class has fewer than five distinct examples, the classifier predicts non-toxic for every document.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    class_samples = [
        sample(
            valid_labels.filter(valid_labels.toxic == class_label),
            "doc_id",
            max_examples,
            class_counts.get(class_label, 0),
        )
        for class_label in (1, 0)
    ]
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(class_samples[0].union(class_samples[1])), "doc_id")
        .filter(octet_length("text") <= max_bytes)
        .select("toxic", "text")
        .distinct()
        .selectExpr(
            "*",
            "sum(octet_length(text)) OVER (PARTITION BY toxic ORDER BY xxhash64(text)) AS bytes",
        )
        .filter(col("bytes") <= max_bytes)
        .toArrow()
    )
    sort_keys = zip(examples["bytes"].to_pylist(), examples["toxic"].to_pylist())
    texts = (
        text
        for text_slice in iter_text_slices(examples["text"].chunks, 1 << 18)
        for text in _encode_words(text_slice)
    )
    encoded_examples = sorted(zip(sort_keys, texts), key=lambda example: example[0])
    del examples, texts
    release_memory()
    toxic_texts, non_toxic_texts = (
        [text for (_, label), text in encoded_examples if label == class_label]
        for class_label in (1, 0)
    )
    return _fit(
        toxic_texts, non_toxic_texts, class_counts.get(1, 0) / class_counts.get(0, 1)
    )


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if the score is at least 0.5), `hits` and `windows` columns.

    Long texts are scored in full, without truncation. A null or empty text counts as one window with no
    hits. The score depends only on the text, and no shuffle is required.
    """
    limit_arrow_batch_size(docs)

    @arrow_udf("score double, hits long, windows long")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            hits, window_counts = _count_hits(
                classifier, _encode_words(texts), [classifier.min_saving]
            )
            scores = _predict_probability(
                _build_features(hits[:, 0], window_counts), classifier.weights
            )
            yield pa.StructArray.from_arrays(
                [scores, hits[:, 0], window_counts], ["score", "hits", "windows"]
            )

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and compress everything twice.
    scored_docs = docs.withColumn(
        "score", score_udf.asNondeterministic()(make_valid_utf8("text"))
    )
    result = col("score")
    return scored_docs.withColumns(
        {
            "score": result.score,
            "predicted": (result.score >= 0.5).cast("int"),
            "hits": result.hits,
            "windows": result.windows,
        }
    )
