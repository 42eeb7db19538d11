"""Test the pipeline stages end to end on a corpus with known cases. The insult and the credential are fake."""

from collections import Counter
from random import Random

from pyspark.sql.functions import length

import corpus_pipeline
from ledgerloom.llm import bpe, queries
from ledgerloom.llm.batches import resolve_tokenizer_path
from ledgerloom.operators.execution import materialize
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_rows = [(doc_id, random_text(rng, 80)) for doc_id in range(100, 200)]
    toxic_rows = [
        (doc_id, " blarg ".join(random_text(rng, 20) for _ in range(4)))
        for doc_id in range(200, 230)
    ]
    secret_row = (300, "kalo password: Zx81-made-up-value mi")
    duplicate_row = (301, clean_rows[0][1].upper())
    ids, texts = zip(
        *edge_case_rows(), *clean_rows, *toxic_rows, secret_row, duplicate_row
    )
    docs_df = documents(
        spark, texts, ids, source=(rng.choice(["a", "b", None]) for _ in ids)
    )
    docs_df = with_conflicting_columns(
        docs_df.withColumn("n_chars", length("text").cast("long"))
    )
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean_rows + toxic_rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    original, non_toxic, deduplicated, redacted, mixed = (
        to_multiset(result, "doc_id", "text") for result in results[:-1]
    )
    assert non_toxic == original - Counter(toxic_rows)
    assert deduplicated == Counter(
        {row for row in non_toxic if row[0] not in (1, 2, 5, 301)}
    )
    assert redacted == deduplicated - Counter([secret_row]) + Counter(
        [(300, "kalo password: [SECRET] mi")]
    )
    assert (
        results[3].filter("NOT n_chars <=> length(text) OR size != 'extra'").isEmpty()
    )
    assert mixed.keys() <= redacted.keys() and 1 < max(mixed.values()) <= 3

    pieces = bpe.load_vocabulary(resolve_tokenizer_path(queries.BPE_FILE)).pieces
    decoded = Counter(
        (row.doc_id, b"".join(pieces[token_id] for token_id in row.ids).decode())
        for row in results[-1].collect()
    )
    assert decoded == Counter((doc_id, text or "") for doc_id, text in mixed.elements())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, [], source=[]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
