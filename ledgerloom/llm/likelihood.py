"""Document likelihood under a subword unigram model, marginalised over all segmentations.

Pieces never cross whitespace, so a document's lattice is a chain of word lattices, and its probability
is the product of the word probabilities and the end-of-document probability. Each distinct word is
scored once, using the forward algorithm in log space.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
)

from ledgerloom.llm.batches import (
    select_top_words,
    lengths_to_offsets,
    positions_within_runs,
    slices,
    iter_text_slices,
)
from ledgerloom.operators.execution import materialize

END = ""
END_PIECE = 0
END_PRIOR = 1e-3
LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """A byte trie of pieces with their natural log-probabilities. Piece 0 is the end-of-document token.

    `steps` holds the sorted trie transitions, encoded as `256 * node + byte`. Transition `i` leads to
    node `i + 1` and completes piece `completes[i]`, or no piece if that value is negative.
    """

    steps: np.ndarray
    completes: np.ndarray
    log_probs: np.ndarray


def build_piece_model(weights: dict[bytes, float]) -> PieceModel:
    """Build a model from unnormalised piece weights. A leading space in a piece marks the start of a word."""
    valid_pieces = {
        piece: weight
        for piece, weight in weights.items()
        if piece.removeprefix(b" ") == b"".join(piece.split())
    }
    prefixes = sorted(
        {piece[:end] for piece in valid_pieces for end in range(len(piece) + 1)},
        key=lambda p: (len(p), p),
    )
    node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(valid_pieces, 1)}
    probs = np.array(list(valid_pieces.values())) / sum(valid_pieces.values())
    return PieceModel(
        np.array([256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]),
        np.array([piece_ids.get(prefix, -1) for prefix in prefixes[1:]]),
        np.log(np.concatenate([[END_PRIOR], (1 - END_PRIOR) * probs])),
    )


def load_model(path: str) -> PieceModel:
    """Load pieces and scores from a SentencePiece model, with byte fallback for text that no piece covers.

    Unigram vocabularies store log-probabilities as scores. BPE vocabularies store negated ranks, which
    are converted to probabilities using Zipf's law.
    """
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
    normal_ids = [
        i
        for i in range(sp.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([sp.get_score(i) for i in normal_ids])
    scores_are_ranks = (scores == scores.round()).all()
    weights = (
        1 / (np.minimum(-scores, len(scores)) + 2)
        if scores_are_ranks
        else np.exp(scores)
    )
    pieces = (sp.id_to_piece(i).replace("▁", " ").encode() for i in normal_ids)
    return build_piece_model(
        {bytes([byte]): weights.min() for byte in range(256)}
        | dict(zip(pieces, weights))
    )


class _Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are pieces."""

    def __init__(self, model: PieceModel, words: pa.Array):
        # No piece contains a newline, so using it as the separator stops edges at word boundaries.
        data = np.frombuffer(
            b" " + b"\n ".join(words.cast(pa.large_binary()).to_pylist()) + b"\n",
            np.uint8,
        )
        self.node_counts = pc.binary_length(words).to_numpy() + 2
        node_offsets = lengths_to_offsets(self.node_counts)
        self.first_nodes = node_offsets[:-1]
        self.last_nodes = node_offsets[1:] - 1

        edges = []
        starts = np.arange(len(data))
        trie_nodes = np.zeros(len(data), np.int64)
        while len(starts):
            transitions = 256 * trie_nodes + data[starts + len(edges)]
            indices = np.minimum(
                np.searchsorted(model.steps, transitions), len(model.steps) - 1
            )
            is_match = model.steps[indices] == transitions
            starts = starts[is_match]
            trie_nodes = indices[is_match] + 1
            pieces = model.completes[trie_nodes - 1]
            edge_starts = starts[pieces >= 0]
            edges.append(
                (edge_starts, edge_starts + len(edges) + 1, pieces[pieces >= 0])
            )
        starts, ends, pieces = map(np.concatenate, zip(*edges))

        # Edges ending at the same offset within their words are independent, so they are processed as one layer.
        depths = positions_within_runs(self.node_counts)[ends]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self.starts = starts[order]
        self.ends = ends[order]
        self.pieces = pieces[order]
        self.weights = model.log_probs[self.pieces]
        layer_offsets = lengths_to_offsets(np.bincount(depths)).tolist()
        self.layers = [
            slice(*bounds) for bounds in zip(layer_offsets, layer_offsets[1:])
        ]

    def _sweep(
        self,
        initial_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        layers: list[slice],
    ) -> np.ndarray:
        log_probs = np.full(self.node_counts.sum(), -np.inf)
        log_probs[initial_nodes] = 0
        for layer in layers:
            np.logaddexp.at(
                log_probs,
                targets[layer],
                log_probs[sources[layer]] + self.weights[layer],
            )
        return log_probs

    def forward(self) -> np.ndarray:
        """Return the forward log-probability of each node, marginalised over all paths that reach it."""
        return self._sweep(self.first_nodes, self.starts, self.ends, self.layers)

    def piece_uses(self, word_counts: np.ndarray, vocab_size: int) -> np.ndarray:
        """Return the expected count of each piece given `word_counts`, using the forward-backward algorithm."""
        forward = self.forward()
        backward = self._sweep(
            self.last_nodes, self.ends, self.starts, self.layers[::-1]
        )
        log_scale = np.repeat(
            np.log(word_counts) - forward[self.last_nodes], self.node_counts
        )
        edge_counts = np.exp(
            (forward + log_scale)[self.starts] + self.weights + backward[self.ends]
        )
        return np.bincount(self.pieces, edge_counts, vocab_size)


def score_words(model: PieceModel, words: pa.Array) -> np.ndarray:
    """Return each word's log10 probability over all segmentations. `END` gets the end-of-document probability."""
    lattice = _Lattice(model, words)
    is_end = lattice.node_counts == 2
    return np.where(
        is_end, model.log_probs[END_PIECE], lattice.forward()[lattice.last_nodes]
    ) / math.log(10)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z, split each text on ASCII whitespace, and append the `END` token."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    terminated = pc.if_else(
        pc.equal(trimmed, ""), END, pc.binary_join_element_wise(trimmed, END, " ")
    )
    return pc.ascii_split_whitespace(terminated)


def count_tokens(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return each distinct `word` with its frequency in all rows (`uses`) and in `is_training` rows (`count`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(
                batch, pc.binary_length(batch["text"]).fill_null(0), 8 << 20
            ):
                tokens = _tokenize(rows["text"])
                table = pa.table(
                    {
                        "word": tokens.flatten(),
                        "learn": rows["learn"].take(tokens.value_parent_indices()),
                    }
                )
                totals = table.group_by("word", use_threads=False).aggregate(
                    [("learn", "count"), ("learn", "sum")]
                )
                yield from totals.select(
                    ["word", "learn_count", "learn_sum"]
                ).to_batches()

    return (
        docs.select("text", is_training.eqNullSafe(True).cast("byte").alias("learn"))
        .mapInArrow(count_partition, "word string, learn_count long, learn_sum long")
        .groupBy("word")
        .agg(F.sum("learn_count").alias("uses"), F.sum("learn_sum").alias("count"))
    )


def adapt_model(
    model: PieceModel, counts_df: DataFrame, adaptation_weight: float
) -> PieceModel:
    """Interpolate the model's probabilities with the expected piece frequencies in the training data.

    `counts_df` is the output of `count_tokens`, and `adaptation_weight` is the weight given to the training
    data. The set of pieces is unchanged.
    """

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model.log_probs))
        for batch in batches:
            is_end = pc.equal(batch["word"], END)
            piece_counts[END_PIECE] += batch["count"].filter(is_end).to_numpy().sum()
            batch = batch.filter(pc.invert(is_end))
            for rows in slices(batch, pc.binary_length(batch["word"]), LATTICE_BYTES):
                piece_counts += _Lattice(model, rows["word"]).piece_uses(
                    rows["count"].to_numpy(), len(piece_counts)
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    train_df = counts_df.filter(col("count") > 0).select("word", "count")
    totals = (
        train_df.mapInArrow(compute_expected_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    if not len(totals):
        return model
    piece_counts = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(model.log_probs)
    )
    return replace(
        model,
        log_probs=np.log(
            (1 - adaptation_weight) * np.exp(model.log_probs)
            + adaptation_weight * piece_counts / piece_counts.sum()
        ),
    )


def _sum_over_tokens(
    docs: DataFrame, words_df: DataFrame, metric_cols: list[str], max_broadcast: int
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and the sum of each `words_df` metric over the tokens of each row in `docs`.

    Up to `max_broadcast` of the most frequent words are looked up map-side. Only the remaining words are
    shuffled, which avoids skew from hot join keys.
    """
    frequent_words = (
        select_top_words(words_df, max_broadcast).select("word", *metric_cols).toArrow()
    )
    known_words = frequent_words["word"].combine_chunks()
    metric_values = {
        name: np.append(frequent_words[name].to_numpy(), 0) for name in metric_cols
    }

    def sum_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(
                batch, pc.binary_length(batch["text"]).fill_null(0), 12 << 20
            ):
                tokens = _tokenize(rows["text"])
                offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
                indices = (
                    pc.index_in(tokens.flatten(), known_words)
                    .fill_null(len(known_words))
                    .to_numpy()
                )
                missing = np.flatnonzero(indices == len(known_words))
                rare = pa.ListArray.from_arrays(
                    np.searchsorted(missing, offsets), tokens.flatten().take(missing)
                )
                sums = {
                    name: np.add.reduceat(column[indices], offsets[:-1])
                    for name, column in metric_values.items()
                }
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "rare": rare,
                        **sums,
                    }
                )

    texts_df = docs.select("doc_id", "text")
    metrics_schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in words_df.select(*metric_cols).dtypes
    )
    partial_sums_df = texts_df.mapInArrow(
        sum_frequent_words,
        f"doc_id {texts_df.dtypes[0][1]}, n_tokens long, rare array<string>, {metrics_schema}",
    )
    partial_sums_df = materialize(
        partial_sums_df.withColumn("row", monotonically_increasing_id())
    )
    rare_sums_df = (
        partial_sums_df.select("row", explode("rare").alias("word"))
        .join(words_df, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in metric_cols))
    )
    totals = (
        expr(f"{name} + coalesce(rare_{name}, 0) AS {name}") for name in metric_cols
    )
    return (
        partial_sums_df.drop("rare")
        .join(rare_sums_df, "row", "left")
        .select("doc_id", "n_tokens", *totals)
    )


def score(
    docs: DataFrame,
    model: PieceModel,
    is_training: Column,
    adaptation_weight: float = 0.5,
    max_broadcast: int = 1 << 20,
) -> DataFrame:
    """Score each full text, training on the rows where `is_training` is true.

    Returns only `doc_id` and these columns:

    - `score`: log10 probability over all segmentations, after applying `adapt_model` with
      `adaptation_weight` (0 keeps the vocabulary's original scores).
    - `base_score`: baseline log10 probability under word counts with add-0.5 smoothing.
    - `n_tokens`: number of tokens in the document.
    - `n_known`: number of those tokens seen in training.
    - `train_tokens`: total number of training tokens.

    Null or empty text consists of only the end token. Duplicate rows are counted and scored separately.
    With no training rows, every token is unknown and the vocabulary's original scores are used.
    """
    counts_df = materialize(count_tokens(docs, is_training))
    train_tokens, vocab_size = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    model = (
        adapt_model(model, counts_df, adaptation_weight) if adaptation_weight else model
    )

    @arrow_udf("double")
    def marginal_log_prob(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in iter_text_slices(batches, LATTICE_BYTES):
            yield pa.array(score_words(model, words))

    metrics = {
        "n_known": (col("count") > 0).cast("long"),
        "base_score": log10(
            (col("count") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        ),
        "score": marginal_log_prob("word"),
    }
    words_df = materialize(counts_df.withColumns(metrics).drop("count"))
    scored_df = _sum_over_tokens(docs, words_df, list(metrics), max_broadcast)
    return scored_df.withColumn("train_tokens", lit(train_tokens).cast("long"))
