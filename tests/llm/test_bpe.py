"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import string
import struct
from collections import Counter
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.sql.functions import array, col, flatten

from ledgerloom.llm import bpe, characters, queries
from ledgerloom.llm.batches import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_input


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(resolve_tokenizer_path(queries.BPE_FILE))


@pytest.fixture(scope="module")
def library():
    lines = Path(resolve_tokenizer_path(queries.BPE_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = Random(1)
    fragments = [*"ab1'.,é漢 \t\n\r\x0b\x1c\x85\u00a0\u2003\u3000\u2014\U0001f600"]
    fragments += ["  ", "'s", "'ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        "a" * 300_001,
        "".join(rng.choices(string.ascii_lowercase * 9 + "X7'", k=50_000)),
    ]
    texts += [
        " " * 999 + "x",
        "aab" * 70 + "a" * 9 + "b" + "a" * 8,
        random_text(rng, 300).replace(" ", ""),
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    docs_df = with_conflicting_columns(
        documents(spark, (text for _, text in rows), (doc_id for doc_id, _ in rows))
    )
    encoded_df = bpe.encode(
        docs_df, vocabulary, bpe.encode_frequent_words(docs_df, vocabulary, limit=200)
    )
    actual = encoded_df.withColumn(
        "decoded", bpe.decode(col("ids"), vocabulary)
    ).collect()
    assert Counter(
        (row.doc_id, row.text) for row in actual if row.word == "extra"
    ) == Counter(rows)
    for row in actual:
        assert (
            row.ids == library.encode_ordinary(row.text or "")
            and row.decoded == (row.text or "").encode()
        )


def test_each_vocabulary_piece_encoded_as_word_matches_tiktoken(
    spark, vocabulary, library
):
    words_df = documents(
        spark, {piece.decode(errors="ignore") for piece in vocabulary.pieces}
    ).repartition(4)
    actual = words_df.select(
        "text", flatten(bpe.encode_words(array("text"), vocabulary))
    ).collect()
    assert (
        len(actual) > 40_000
        and [text for text, ids in actual if ids != library.encode_ordinary(text)] == []
    )


def test_letters_and_digits_newer_than_jvm_unicode_match_tiktoken(
    spark, vocabulary, library
):
    code_point_ranges = characters.category_ranges("L") + characters.category_ranges(
        "N"
    )
    boundaries = {
        code_point
        for first, last in code_point_ranges
        for code_point in (first - 1, first, last, last + 1)
    }
    # From Unicode 14, 15 and 16: an Arabic letter, a Kawi digit and a Garay letter.
    chars = map(chr, sorted(boundaries | {0x0870, 0x11F50, 0x10D50}))
    docs_df = documents(
        spark, (f"{char}'s a{char}'ll 1{char}2 ({char}) {char}é" for char in chars)
    ).repartition(4)
    actual = bpe.encode(docs_df, vocabulary).collect()
    assert [
        row.text for row in actual if row.ids != library.encode_ordinary(row.text)
    ] == []


def test_encode_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_load_vocabulary_rejects_invalid_merge_ranks(tmp_path):
    pieces = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        b"%s %d\n" % (base64.b64encode(piece), rank)
        for rank, piece in enumerate(pieces)
    )
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    with pytest.raises(ValueError, match="not the merge"):
        bpe.load_vocabulary(str(tmp_path / "ranks"))


def test_sample_digests_match_tiktoken(spark, samples, library):
    def summarize(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = Counter(
        (row["doc_id"], *summarize(row["text"]))
        for row in read_input(samples / "sf0.001", "documents")
    )
    assert (
        to_multiset(queries.token_round_trip(spark, str(samples / "sf0.001")))
        == expected
    )
