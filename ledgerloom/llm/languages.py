"""Language identification for mixed-language text.

A word's script determines its candidate languages, and each candidate scores the word by its character
trigrams. The Viterbi algorithm then finds the best label sequence, with a penalty for each language switch.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, make_valid_utf8, struct

from ledgerloom.llm.batches import (
    lengths_to_offsets,
    positions_within_runs,
    iter_text_slices,
)

UNDETERMINED = "und"
# The main Unicode blocks of each script. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
# Minimum fraction of a language's training words in a script for it to be a candidate for that script.
MIN_SCRIPT_SHARE = 0.01
TRIGRAM_BITS = 16
NUM_TRIGRAM_BUCKETS = 1 << TRIGRAM_BITS
MAX_LANGUAGES = 512
RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


class Alphabet(NamedTuple):
    """Lookup tables indexed by code point.

    `scripts` holds the script ID, or 0 for non-letters. `folded` holds the lowercase code point, or 0 for
    anything other than a letter or mark.
    """

    scripts: np.ndarray
    folded: np.ndarray


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained model: trigram hash log-probabilities per language, and candidate languages per script."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    candidates: np.ndarray
    alphabet: Alphabet


class _WordTrigrams(NamedTuple):
    """Features for a batch of texts: the hashed trigram centred on each letter, and the word positions and scripts."""

    trigrams: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray


def _build_alphabet() -> Alphabet:
    is_letter = np.char.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    # The last entry is a non-letter sentinel; all higher code points are clipped to it.
    size = np.flatnonzero(is_letter)[-1] + 2
    scripts = np.full(size, NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    characters = map(chr, range(size))
    folded = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        for char in characters
    ]
    return Alphabet(scripts * is_letter[:size], np.array(folded, np.uint32))


def _extract_word_trigrams(texts: pa.Array, alphabet: Alphabet) -> _WordTrigrams:
    """Extract hashed trigrams and word positions, where a word is a run of letters in the same script."""
    text_list = texts.to_pylist()
    codes = np.frombuffer(
        f" {' '.join(text_list)} ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    scripts = alphabet.scripts.take(codes, mode="clip")
    folded = alphabet.folded.take(codes, mode="clip")
    hashes = (folded[:-2] * np.uint32(0x01000193) ^ folded[1:-1]) * np.uint32(
        0x01000193
    ) ^ folded[2:]
    trigrams = hashes[scripts[1:-1] > 0] * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS)

    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1])
    starts = boundaries[scripts[boundaries + 1] > 0]
    ends = boundaries[scripts[boundaries] > 0]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in text_list])
    word_counts = np.diff(np.searchsorted(starts, text_offsets))
    relative_starts = starts - np.repeat(text_offsets[:-1], word_counts)
    return _WordTrigrams(
        trigrams.astype(np.intp),
        ends - starts,
        scripts[starts + 1],
        relative_starts,
        word_counts,
    )


def train(docs: DataFrame) -> LanguageProfiles:
    """Train language profiles from the trigram and script counts of each full `text`, labelled by `lang`.

    Rows with a null `text` or `lang` are ignored. Each profile takes 256 KiB. More than `MAX_LANGUAGES`
    distinct labels is assumed to be an input error and raises `ValueError`.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        "lang", make_valid_utf8("text").alias("text")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    alphabet = _build_alphabet()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                counts = np.zeros(NUM_TRIGRAM_BUCKETS + NUM_SCRIPTS, np.int64)
                for texts in iter_text_slices(
                    [batch["text"].filter(pc.equal(batch["lang"], lang))]
                ):
                    words = _extract_word_trigrams(texts, alphabet)
                    counts[:NUM_TRIGRAM_BUCKETS] += np.bincount(
                        words.trigrams, minlength=NUM_TRIGRAM_BUCKETS
                    )
                    counts[NUM_TRIGRAM_BUCKETS:] += np.bincount(
                        words.scripts, minlength=NUM_SCRIPTS
                    )
                seen = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(seen)),
                        "feature": seen,
                        "count": counts[seen],
                    }
                )

    features_df = labelled_df.mapInArrow(
        count_features, "lang string, feature long, count long"
    )
    totals = (
        features_df.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), NUM_TRIGRAM_BUCKETS + NUM_SCRIPTS), np.float32)
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["feature"].to_numpy()
    ] = totals["count"].to_numpy()
    trigram_probs, script_probs = (
        part / part.sum(1, keepdims=True)
        for part in np.split(counts, [NUM_TRIGRAM_BUCKETS], axis=1)
    )
    uses_script = script_probs.T >= MIN_SCRIPT_SHARE
    candidates = uses_script | ~uses_script.any(1, keepdims=True)
    return LanguageProfiles(
        tuple(languages.to_pylist()),
        np.log(0.99 * trigram_probs + 0.01 / NUM_TRIGRAM_BUCKETS),
        candidates,
        alphabet,
    )


def viterbi(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best label for each word, given one row of `scores` per word and the word count of each text.

    Decoding is vectorised across texts, one word position at a time. Ties keep the current label if possible,
    and otherwise go to the first label.
    """
    positions = positions_within_runs(word_counts)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    length_ranks = np.argsort(np.argsort(-word_counts, kind="stable"))
    packed_indices = step_offsets[positions] + np.repeat(length_ranks, word_counts)
    path_scores = np.empty_like(scores)
    path_scores[packed_indices] = scores
    for prev_start, start, end in zip(
        step_offsets.tolist(), step_offsets[1:].tolist(), step_offsets[2:].tolist()
    ):
        previous = path_scores[prev_start : prev_start + end - start]
        path_scores[start:end] += np.maximum(
            previous - np.maximum.reduce(previous, 1, keepdims=True), -switch_penalty
        )
    path_scores = path_scores[packed_indices]

    # Backtrack: keep a label until reaching a word where it scores more than the switch penalty below the best.
    should_switch = path_scores < path_scores.max(1, keepdims=True) - switch_penalty
    word_indices = np.arange(len(scores), dtype=np.int32)
    span_starts = np.maximum.accumulate(
        word_indices[:, None]
        * (np.roll(should_switch, 1, axis=0) | (positions == 0)[:, None])
    )
    labels = np.full(len(scores), -1)
    ends = lengths_to_offsets(word_counts)[1:][word_counts > 0] - 1
    while len(ends):
        span_labels = path_scores[ends].argmax(1)
        starts = span_starts[ends, span_labels]
        labels[starts] = span_labels
        ends = starts[positions[starts] > 0] - 1
    return labels[np.maximum.accumulate(word_indices * (labels >= 0))]


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> pa.StructArray:
    words = _extract_word_trigrams(texts, profiles.alphabet)
    word_offsets = lengths_to_offsets(words.lengths)[:-1]
    word_scores = np.column_stack(
        [
            np.add.reduceat(row[words.trigrams], word_offsets)
            for row in profiles.log_probs
        ]
    )
    labels = viterbi(
        np.where(profiles.candidates[words.scripts], word_scores, -np.inf),
        words.per_text,
        switch_penalty,
    )

    num_texts = len(texts)
    num_langs = len(profiles.languages)
    text_indices = np.repeat(np.arange(num_texts), words.per_text)
    letter_counts = np.bincount(
        text_indices * num_langs + labels, words.lengths, num_texts * num_langs
    ).reshape(num_texts, num_langs)
    top_lang = letter_counts.argmax(1)
    log_likelihoods = np.column_stack(
        [
            np.bincount(
                text_indices, column * (labels == top_lang[text_indices]), num_texts
            )
            for column in word_scores.T
        ]
    )
    posterior = np.exp(
        log_likelihoods[np.arange(num_texts), top_lang]
        - np.logaddexp.reduce(log_likelihoods, 1)
    )
    scores = posterior * letter_counts.max(1) / np.maximum(letter_counts.sum(1), 1)

    lang_names = pa.array([*profiles.languages, UNDETERMINED])
    span_offsets = np.flatnonzero(
        np.diff(text_indices * num_langs + labels, prepend=-1, append=-1)
    )
    first_words = span_offsets[:-1]
    last_words = span_offsets[1:] - 1
    span_fields = [
        words.starts[first_words],
        words.starts[last_words] + words.lengths[last_words],
        lang_names.take(labels[first_words]),
    ]
    spans = pa.ListArray.from_arrays(
        np.searchsorted(text_indices[first_words], np.arange(num_texts + 1)),
        pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"]),
    )
    predictions = lang_names.take(np.where(words.per_text > 0, top_lang, num_langs))
    return pa.StructArray.from_arrays(
        [predictions, scores, spans], ["lang_pred", "score", "spans"]
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 25.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns for each full text, without a shuffle.

    `lang_pred` is the language covering the most letters, with ties going to the one that sorts first.
    `score` is that language's fraction of the letters multiplied by its posterior probability on them.
    `spans` holds (`start`, `end`, `lang`) structs with code point offsets and an exclusive end. Each language
    switch costs `switch_penalty` nats.

    The result is `und` with score 0 and no spans if the text is null or has no letters, or if `profiles`
    has no languages.
    """

    @arrow_udf(RESULT_SCHEMA)
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(
            batches, (16 << 20) // max(len(profiles.languages), 8)
        ):
            yield _identify_batch(texts, profiles, switch_penalty)

    fallback = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
        f"struct<{RESULT_SCHEMA}>"
    )
    result = (
        predict_language.asNondeterministic()(make_valid_utf8("text"))
        if profiles.languages
        else fallback
    )
    predictions_df = docs.withColumn("lang_pred", result)
    return predictions_df.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score", "spans")}
    )
