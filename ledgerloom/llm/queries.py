"""Predefined queries that apply each operator to a full table in a data directory, using production settings."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, sha2, size, struct, to_json

from ledgerloom.llm import (
    bpe,
    languages,
    likelihood,
    mixing,
    search,
    simhash,
    toxicity,
    urls,
)
from ledgerloom.llm.batches import read_table, resolve_tokenizer_path
from ledgerloom.llm.expressions import to_hex64, in_fold
from ledgerloom.operators.execution import materialize

BPE_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def sql_definition(name: str) -> str:
    """Return the DuckDB SQL equivalent of the query `name`. Only available for queries expressible in SQL."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread_by="doc_id")


def train_toxicity_classifier(docs: DataFrame, data_dir: str) -> toxicity.Classifier:
    """Train a classifier on the `labels` table in `data_dir`, holding out one of five folds."""
    return toxicity.train(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    classifier = train_toxicity_classifier(
        read_table(spark, data_dir, "documents"), data_dir
    )
    scored_docs = toxicity.score(
        _read_documents(spark, data_dir).select("doc_id", "text"), classifier
    )
    return scored_docs.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        "predicted",
        "hits",
        "windows",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.load_vocabulary(resolve_tokenizer_path(BPE_FILE))
    token_ids = col("ids")
    return bpe.encode(
        _read_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(bpe.pack_ids(token_ids, vocabulary), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, with a word-count baseline."""
    held_out = in_fold(1, 5)
    scored_docs = likelihood.score(
        _read_documents(spark, data_dir),
        likelihood.load_model(resolve_tokenizer_path(SENTENCEPIECE_FILE)),
        ~held_out,
    )
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, capped at three epochs."""
    doc_sizes = materialize(
        mixing.with_word_count(_read_documents(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    mixed_docs = mixing.compute_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixed_docs.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, its language spans and whether it was held out from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = languages.identify_languages(
        docs.select("doc_id", "text"), languages.train(docs.filter(~held_out))
    )
    spans = to_json("spans").alias("spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", spans
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, quantised to steps of 1/64."""
    quantised_embedding = search.quantise(col("embedding"), 64).alias("embedding")
    vectors = materialize(
        read_table(spark, data_dir, "embeddings").select("vec_id", quantised_embedding)
    )
    return search.top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component."""
    return simhash.find_components(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", to_hex64(col("fingerprint"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the rule that determined it."""
    rule_structs = (struct(*map(lit, rule)) for rule in URL_RULES)
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rule_structs)))
        .toDF("host", "path", "verdict")
    )
    pages_with_verdict = urls.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules
    )
    return pages_with_verdict.select("page_id", "host", "path", "rule", "verdict")
