from __future__ import annotations

import shutil

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.training import assign_fold
from orderloom.scratch import materialize
from tests.llm import corpus


def test_each_stage_removes_expected_content(spark, sample):
    source_df = queries.read_table(spark, sample, "documents")
    labelled_df = source_df.join(queries.read_table(spark, sample, "labels"), "doc_id")
    clean_df = labelled_df.filter(
        "toxic = 0 AND quality = 1 AND lang = 'en' AND n_chars > 3000"
    )
    first, second, third = (row.text for row in clean_df.orderBy("doc_id").take(3))
    # The insults are synthetic test data.
    toxic_text = f"{third} You stupid idiot, you pathetic worthless moron, you loser."
    overlapping_text = f"{second}\n{' '.join(first.split()[100:160])}"
    texts = [
        first,
        toxic_text,
        "12345 67890",
        first.upper(),
        overlapping_text,
        None,
        "",
    ]
    documents_df = corpus.make_documents(spark, [*enumerate(texts), (0, first)])
    documents_df = documents_df.withColumn("n_chars", length("text").cast("long"))
    documents_df = corpus.with_conflicting_columns(
        documents_df, "score", "row", "rejected", "n_words", "member"
    )

    expected_dtypes = documents_df.dtypes
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, sample))
        assert documents_df.dtypes == expected_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    assert ids_by_stage == [[0, 0, 2, 3, 4, 5, 6], [0, 0, 3, 4], [0, 4], [0, 4]]
    actual = (
        documents_df.orderBy("doc_id")
        .select("text", "n_chars", "score", "n_words")
        .collect()
    )
    assert actual == [
        (text, len(text), "mine", "mine") for text in (first, f"{second}\n")
    ]


@pytest.mark.parametrize(
    "rows", [[], corpus.make_edge_case_rows()], ids=["empty", "odd"]
)
def test_pipeline_handles_unlabelled_corpus(spark, tmp_path, rows):
    documents_df = corpus.make_documents(spark, [(*row, "north") for row in rows])
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    corpus.make_labels(spark, "toxic", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert {row.doc_id for row in sequences} <= {doc_id for doc_id, _ in rows}
    assert any(row.doc_tokens > 60_000 for row in sequences) == bool(rows)


def test_held_out_labels_do_not_leak_into_training(spark, tiny, tmp_path):
    shutil.copy(f"{tiny}/documents.parquet", tmp_path)
    flipped_labels = {
        column: when(is_held_out, 1 - col(column)).otherwise(col(column))
        for column, is_held_out in {
            "toxic": assign_fold(3) == 1,
            "quality": assign_fold(5) == 0,
        }.items()
    }
    labels_df = queries.read_table(spark, tiny, "labels").withColumns(flipped_labels)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    for query in (queries.toxicity_scores, queries.quality_scores):
        scores_before, scores_after = (
            dict(query(spark, input_dir).select("doc_id", "score").collect())
            for input_dir in (tiny, str(tmp_path))
        )
        assert scores_after == pytest.approx(scores_before, abs=1e-6)
