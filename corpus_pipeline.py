"""Pipeline that turns raw documents into token IDs for a training data mix.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from ledgerloom.llm import bpe, mixing, secrets, simhash, toxicity
from ledgerloom.llm.batches import read_table, resolve_tokenizer_path
from ledgerloom.llm.queries import BPE_FILE, SOURCE_WEIGHTS, train_toxicity_classifier
from ledgerloom.operators.execution import materialize


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct that keeps the original record from being overwritten by an operator."""
    return docs.select(*columns, struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on `labels`. Null and empty texts are kept."""
    scored = toxicity.score(
        _select_with_row_struct(docs, "text"), train_toxicity_classifier(docs, sf_dir)
    )
    return scored.filter("predicted = 0").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping the lowest ID per cluster.

    Texts with no words form a single cluster.
    """
    return simhash.deduplicate(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` where the text changed. No rows are dropped."""
    redacted = secrets.redact(
        _select_with_row_struct(docs, "text"),
        secrets.train(secrets.labelled_samples(docs)),
    )
    updated_columns = {
        "text": col("text"),
        "n_chars": expr("if(text <=> row.text, row.n_chars, length(text))"),
    }
    return redacted.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights with zero to three copies per document. Null counts as a source."""
    word_counts = mixing.with_word_count(
        _select_with_row_struct(docs, "doc_id", "source", "text")
    ).drop("text")
    return mixing.explode_copies(
        mixing.compute_mix(
            word_counts, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
        )
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, token `ids` and `n_tokens` for each row. Null or empty text yields no tokens."""
    encoded = bpe.encode(
        docs.select("doc_id", "source", "text"),
        bpe.load_vocabulary(resolve_tokenizer_path(BPE_FILE)),
    )
    return encoded.select(
        "doc_id", "source", "ids", size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents", spread_by="doc_id")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
