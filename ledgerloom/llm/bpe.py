"""Byte-level byte-pair encoding (BPE) with a pretrained vocabulary.

Merges are applied to each word's bytes with Spark higher-order functions, using a literal hash table of
merge ranks. Only distinct words are encoded: the corpus's frequent words are encoded once and looked up
by every task, and the few remaining words are encoded once per document. Document text is never shuffled.
"""

import base64
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    arrow_udf,
    call_function,
    col,
    concat,
    conv,
    crc32,
    flatten,
    get,
    instr,
    least,
    length,
    lit,
    octet_length,
    overlay,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sequence,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from ledgerloom.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    select_top_words,
    lengths_to_offsets,
    release_memory,
    iter_text_slices,
)
from ledgerloom.llm.characters import to_java_regex
from ledgerloom.llm.expressions import bind, large_literal
from ledgerloom.operators.execution import materialize

# Pre-tokenization regex for the 50,000-token vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# With at least this many symbols, each step merges all occurrences of the best pair. The token IDs are unaffected.
LONG_WORD_THRESHOLD = 48
STEPS_PER_PASS = 1024

SPACE, OTHER_BLANK, MAYBE_BLANK, ALPHANUMERIC, SIGN, OTHER = range(6)


def _classify_byte(byte: int) -> int:
    if byte > 127:
        # UTF-8 lead bytes of the non-ASCII whitespace characters.
        return MAYBE_BLANK if byte in b"\xc2\xe1\xe2\xe3" else OTHER
    if bytes([byte]).isspace():
        return SPACE if byte == 32 else OTHER_BLANK
    return ALPHANUMERIC if chr(byte).isalnum() else SIGN


BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: the bytes of each token ID, and a mapping from ID pairs to their merged ID."""

    pieces: tuple[bytes, ...]
    merges: Mapping[tuple[int, int], int]


def _find_merge_pair(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the two token IDs that merge into `piece`, found by applying all lower-ranked merges."""
    piece_rank = ranks[piece]
    symbols = [piece[i : i + 1] for i in range(len(piece))]
    while len(symbols) > 2:
        pair_ranks = [
            ranks.get(left + right, piece_rank)
            for left, right in zip(symbols, symbols[1:])
        ]
        if min(pair_ranks) >= piece_rank:
            raise ValueError(
                f"the token {piece!r} is not the merge of two earlier ones"
            )
        i = pair_ranks.index(min(pair_ranks))
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return ranks[symbols[0]], ranks[symbols[1]]


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a rank file in which each line holds a base64-encoded token and its rank, which is also its ID."""
    with open(path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    id_to_piece = {rank: piece for piece, rank in ranks.items()}
    merges = {
        _find_merge_pair(piece, ranks): rank
        for piece, rank in ranks.items()
        if len(piece) > 1
    }
    return Vocabulary(
        tuple(id_to_piece.get(rank, b"") for rank in range(max(id_to_piece) + 1)),
        merges,
    )


def _build_rank_buckets(vocabulary: Vocabulary, width: int) -> list[str]:
    """Hash the merge ranks into string buckets of a few `pair=rank` entries each.

    Every bucket starts with the sentinel rank returned for missing pairs. A Spark map literal is avoided
    because lookups are linear scans and each entry costs several JVM objects, which every plan serialises
    and every task rebuilds.
    """

    def to_hex_code(token_id: int) -> str:
        # Single bytes use their byte value as the code; merged pieces follow in rank order.
        piece = vocabulary.pieces[token_id]
        return f"{piece[0] if len(piece) == 1 else 256 + token_id:0{width}X}"

    buckets = ["=" + "~" * width] * (1 << (len(vocabulary.merges) // 4).bit_length())
    for (left, right), rank in vocabulary.merges.items():
        pair = to_hex_code(left) + to_hex_code(right)
        buckets[
            zlib.crc32(pair.encode()) % len(buckets)
        ] += f" {pair}={to_hex_code(rank)}"
    return buckets


class _MergeSteps:
    """Column expressions that apply BPE merges to a single word.

    The state is a byte string with one space-separated cell per symbol. A cell holds the rank of the pair
    starting at that symbol, followed by the symbol's code. Codes are fixed-width hexadecimal, so the smallest
    cell is the next merge, and a merge overwrites three cells. A string is used because Spark interprets
    lambdas and would copy an array element by element.
    """

    def __init__(self, rank_map: Column, bucket_count: int, width: int):
        self.rank_map = rank_map
        self.bucket_count = bucket_count
        self.width = width
        # Sentinel for a missing rank, also used as the code of the padding symbols around a word.
        self.none = lit("~" * width)

    def _rank(self, pair: Column) -> Column:
        bucket = self.rank_map[crc32(pair).bitwiseAND(self.bucket_count - 1)]
        return call_function("substring_index", bucket, pair, lit(-1)).substr(
            2, self.width
        )

    def cells(self, codes: Column) -> Column:
        """Build the merge state from a string of concatenated symbol codes."""

        def extract_pairs(padded: Column) -> Column:
            starts = sequence(lit(1), length(padded) - self.width, lit(self.width))
            return transform(
                starts,
                lambda pos: substring(padded, pos, 2 * self.width).cast("string"),
            )

        # Pad the end twice so the last pair is full width: half a pair could falsely match inside a bucket entry.
        pairs = bind(
            extract_pairs, concat(self.none, codes, self.none, self.none).cast("binary")
        )
        cells = transform(
            pairs, lambda pair: concat(self._rank(pair), pair.substr(1, self.width))
        )
        return array_join(cells, " ")

    def _first(self, state: Column, pos: Column) -> Column:
        width = self.width
        merged, left, right = (
            substring(state, pos + offset, width)
            for offset in (0, -width - 1, 5 * width + 2)
        )
        ranks = bind(self._rank, concat(left, merged)), bind(
            self._rank, concat(merged, right)
        )
        replacement = concat(ranks[0], left, lit(" "), ranks[1], merged)
        return overlay(state, replacement, pos - (2 * width + 1), 6 * width + 2)

    def _everywhere(self, state: Column, best: Column) -> Column:
        merged = regexp_replace(
            state, concat(best, lit(r" \S+")), repeat(best.substr(1, self.width), 2)
        )
        return self.cells(regexp_replace(merged, f"(^| ).{{{self.width}}}~*", ""))

    def _step(self, state: Column, _: Column) -> Column:
        """Merge the lowest-ranked pair, or mark the state as finished with a trailing space if none remains."""

        def merge_best_pair(best: Column) -> Column:
            is_short = octet_length(state) < LONG_WORD_THRESHOLD * (2 * self.width + 1)
            return (
                when(best.startswith("~"), concat(state, lit(" ")))
                .when(
                    is_short,
                    bind(lambda pos: self._first(state, pos), instr(state, best)),
                )
                .otherwise(self._everywhere(state, best))
            )

        return when(state.endswith(" "), state).otherwise(
            bind(merge_best_pair, array_min(split(state, " ")))
        )

    def fold(self, state: Column, max_steps: Column) -> Column:
        """Apply merges until no mergeable pair remains.

        No-op steps still copy the state, so steps are grouped into passes that a long word can skip once finished.
        """

        def run_pass(acc: Column, _: Column) -> Column:
            steps = sequence(lit(1), least(max_steps, lit(STEPS_PER_PASS)))
            return when(acc.endswith(" "), acc).otherwise(
                aggregate(steps, acc, self._step)
            )

        return aggregate(
            sequence(lit(1), max_steps, lit(STEPS_PER_PASS)), state, run_pass
        )


def encode_words(words: Column, vocabulary: Vocabulary) -> Column:
    """Return the token IDs of each word in an array, merging pairs by rank within each `SPLIT_PATTERN` match."""
    width, charset = (
        (4, "UTF-16BE") if len(vocabulary.pieces) + 256 <= 1 << 16 else (8, "UTF-32")
    )
    byte_ids = large_literal(
        [vocabulary.pieces.index(bytes([byte])) for byte in range(256)], "array<int>"
    )
    buckets = _build_rank_buckets(vocabulary, width)
    patterns = f"(?U){SPLIT_PATTERN}", to_java_regex(SPLIT_PATTERN)

    def extract_ids(state: Column) -> Column:
        cell_width = 2 * width + 1
        starts = sequence(
            lit(cell_width + width + 1),
            octet_length(state) - cell_width,
            lit(cell_width),
        )
        decimals = transform(
            starts,
            lambda pos: conv(substring(state, pos, width).cast("string"), 16, 10),
        )
        codes = decimals.cast("array<int>")
        return transform(
            codes, lambda code: when(code < 256, byte_ids[code]).otherwise(code - 256)
        )

    def encode_with_ranks(rank_map: Column) -> Column:
        merge_steps = _MergeSteps(rank_map, len(buckets), width)

        def encode_match(match: Column) -> Column:
            match_bytes = match.cast("binary")
            initial_state = merge_steps.cells(
                F.hex(F.encode(F.decode(match_bytes, "ISO-8859-1"), charset))
            )
            return bind(
                extract_ids,
                merge_steps.fold(initial_state, length(match_bytes)).cast("binary"),
            )

        def find_matches(word: Column) -> Column:
            # The extended pattern is long, so a task only compiles it when a word needs it.
            basic, extended = (
                regexp_extract_all(word, lit(pattern), 0) for pattern in patterns
            )
            return when(word.rlike(r"\p{Cn}"), extended).otherwise(basic)

        return transform(
            words, lambda word: flatten(transform(find_matches(word), encode_match))
        )

    return bind(encode_with_ranks, large_literal(buckets, "array<string>"))


def _find_unmergeable_pairs(vocabulary: Vocabulary) -> np.ndarray:
    """Return a 256x256 mask of the ASCII alphanumeric byte pairs that occur in no piece or contraction."""
    is_alphanumeric = np.frombuffer(BYTE_CLASSES, np.uint8) == ALPHANUMERIC
    unmergeable = np.outer(is_alphanumeric, is_alphanumeric)
    vocab_bytes = np.frombuffer(
        b" ".join([*vocabulary.pieces, SPLIT_PATTERN.encode()]), np.uint8
    )
    unmergeable[vocab_bytes[:-1], vocab_bytes[1:]] = False
    return unmergeable


def _pretokenize(texts: pa.Array, unmergeable: np.ndarray) -> pa.ListArray:
    """Split texts at the `SPLIT_PATTERN` boundaries that ASCII alone identifies and no lookahead crosses.

    This is much cheaper than the regex and almost always yields single matches; `encode_words` splits the rest.
    Long words are also split between `unmergeable` byte pairs, which does not affect the token IDs.
    """
    texts = texts.cast(pa.binary())
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = b"".join(texts.to_pylist())
    classes = np.frombuffer(data.translate(BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_last_whitespace = (classes[:-1] <= OTHER_BLANK) & (
        classes[1:] > MAYBE_BLANK
    )
    is_boundary[1:-1] |= is_last_whitespace & (classes[:-1] == OTHER_BLANK) | (
        classes[:-1] == ALPHANUMERIC
    ) & (classes[1:] == SIGN)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    for start, end in word_offsets[
        np.flatnonzero(np.diff(word_offsets) > LONG_WORD_THRESHOLD)[:, None] + [0, 1]
    ]:
        word_bytes = np.frombuffer(data[start:end], np.uint8)
        is_boundary[start + 1 : end] = unmergeable[word_bytes[:-1], word_bytes[1:]]
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def encode_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 1 << 20
) -> pa.Table:
    """Return a (`word`, `ids`) lookup table for up to `limit` of the most frequent short words in `docs`."""
    limit_arrow_batch_size(docs)
    unmergeable = _find_unmergeable_pairs(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_slices(
            (batch["text"] for batch in batches), BATCH_BYTES
        ):
            yield pa.record_batch(
                pc.value_counts(_pretokenize(texts, unmergeable).flatten()).flatten(),
                ["word", "uses"],
            )

    counts_df = docs.select("text").mapInArrow(count_words, "word string, uses long")
    top_words_df = select_top_words(
        materialize(counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))), limit
    )
    return top_words_df.select(
        "word", flatten(encode_words(array("word"), vocabulary)).alias("ids")
    ).toArrow()


def _lookup_word_indices(words: pa.Array, known_words: pa.ChunkedArray) -> pa.Array:
    """Return the index of each word in `known_words`, or null if it is absent.

    The hash table is built on the distinct `words`, which are the smaller side.
    """
    dict_encoded = words.dictionary_encode()
    dict_indices = (
        pc.index_in(known_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    known_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
    known_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
    return pa.array(known_indices, mask=known_indices < 0).take(dict_encoded.indices)


def _split_known_and_unknown(
    doc_words: pa.ListArray, known_indices: pa.Array, known_ids: pa.ListArray
) -> pa.StructArray:
    """Split each document into already encoded runs and words that still need encoding.

    `known_indices` holds each word's index in `known_ids`, or null. Returns one struct per document with its
    distinct `unknown` words, the `runs` of known token IDs around them, and `gaps`, the index in `unknown`
    of the word between each pair of consecutive runs.
    """
    ids = known_ids.take(known_indices)
    id_offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    word_offsets = lengths_to_offsets(pc.list_value_length(doc_words).to_numpy())
    missing = np.flatnonzero(known_indices.is_null().to_numpy(zero_copy_only=False))
    gap_offsets = np.searchsorted(missing, word_offsets)
    runs = pa.ListArray.from_arrays(
        id_offsets[np.sort(np.concatenate([word_offsets, missing]))], ids.flatten()
    )

    unknown_words = doc_words.flatten().take(missing).dictionary_encode()
    doc_indices = np.repeat(np.arange(len(doc_words)), np.diff(gap_offsets))
    unique_keys, gaps = np.unique(
        doc_indices << 32 | unknown_words.indices.to_numpy(), return_inverse=True
    )
    unknown_offsets = np.searchsorted(unique_keys >> 32, np.arange(len(doc_words) + 1))
    fields = {
        "unknown": pa.ListArray.from_arrays(
            unknown_offsets, unknown_words.dictionary.take(unique_keys & 0xFFFFFFFF)
        ),
        "runs": pa.ListArray.from_arrays(
            gap_offsets + np.arange(len(doc_words) + 1), runs
        ),
        "gaps": pa.ListArray.from_arrays(
            gap_offsets, (gaps - unknown_offsets[doc_indices]).astype(np.int32)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, frequent_words: pa.Table | None = None
) -> DataFrame:
    """Add an `ids` column with the token IDs of each full text, without special tokens.

    Null or empty text produces no tokens. `frequent_words` is a lookup table from `encode_frequent_words`,
    computed from `docs` by default. It is only a cache and never affects the IDs, so a table from an earlier
    corpus can be reused.
    """
    limit_arrow_batch_size(docs)
    # Broadcast the table so it is serialised once and released. A closure would copy it and keep it in memory.
    sc = docs.sparkSession.sparkContext
    broadcast_table = sc.broadcast(
        encode_frequent_words(docs, vocabulary)
        if frequent_words is None
        else frequent_words
    )
    release_memory()
    unmergeable = _find_unmergeable_pairs(vocabulary)

    @arrow_udf("unknown array<string>, runs array<array<int>>, gaps array<int>")
    def lookup_known_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known_words = broadcast_table.value["word"]
        known_ids = broadcast_table.value["ids"].combine_chunks()
        for texts in iter_text_slices(batches, BATCH_BYTES):
            words = _pretokenize(texts, unmergeable)
            yield _split_known_and_unknown(
                words, _lookup_word_indices(words.flatten(), known_words), known_ids
            )

    lookup = col("ids")

    def fill_gaps(unknown_ids: Column) -> Column:
        def append_gap_ids(run: Column, gap: Column) -> Column:
            return when(gap.isNull(), array(run)).otherwise(
                array(run, unknown_ids[gap])
            )

        return zip_with(lookup["runs"], lookup["gaps"], append_gap_ids)

    lookup_df = docs.withColumn("ids", lookup_known_words.asNondeterministic()("text"))
    return lookup_df.withColumn(
        "ids",
        flatten(flatten(bind(fill_gaps, encode_words(lookup["unknown"], vocabulary)))),
    )


def _concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    # `array_join` only accepts strings. Casting between binary and string preserves the bytes.
    def join_pieces(piece_table: Column) -> Column:
        return array_join(
            transform(ids, lambda token_id: get(piece_table, token_id)), ""
        )

    return bind(
        join_pieces, large_literal(list(pieces), "array<binary>").cast("array<string>")
    ).cast("binary")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes. Null and unknown IDs are skipped; a null array returns null."""
    return _concat_pieces(ids, vocabulary.pieces)


def pack_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Pack token IDs as little-endian unsigned 32-bit integers, the format that training code expects."""
    return _concat_pieces(
        ids,
        [token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.pieces))],
    )
