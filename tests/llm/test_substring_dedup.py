from __future__ import annotations

import random

import duckdb
import pytest

from orderloom.errors import ConfigurationError
from orderloom.llm import queries
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.plain_sql import get_job_sql
from tests.llm import brute_force, corpus


def assert_matches_brute_force(spark, rows, window, **kwargs):
    deduplicated = remove_repeated_passages(
        corpus.make_documents(spark, rows), window, **kwargs
    ).collect()
    actual = [
        (row.doc_id, row.n_words, brute_force.words_of(row.text))
        for row in deduplicated
    ]
    assert corpus.sort_rows(actual) == corpus.sort_rows(
        brute_force.deduplicate_substrings(rows, window)
    )
    for row, (_, n_words, remaining_words) in zip(deduplicated, actual):
        assert (
            row.n_removed
            == n_words - len(remaining_words)
            == sum(span.length for span in row.removed)
        )


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (5, 5), (13, 2)])
def test_overlapping_duplicates_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    word_lists = (
        rng.choices(range(vocabulary), k=rng.randint(0, 60)) for _ in range(200)
    )
    rows = [(rng.randint(-90, 90), " ".join(map(str, words))) for words in word_lists]
    assert_matches_brute_force(spark, rows, window, shard_bytes=1500)


def test_edge_cases_and_frequent_passage_match_brute_force(spark):
    passage = corpus.generate_text(999, 60).split()
    rows = [
        (
            n,
            " ".join(
                [
                    corpus.generate_text(n, 20),
                    *(passage[n % 7 : 60 - n % 5] if n % 3 == 0 else []),
                ]
            ),
        )
        for n in range(2, 150)
    ]
    rows += [
        (200, "ha " * 500),
        (201, "ha " * 13),
        (202, "ha " * 12),
        (None, " ".join(passage)),
    ]
    assert_matches_brute_force(
        spark,
        [*rows, *corpus.make_edge_case_rows(), *corpus.make_edge_case_rows(20_000)],
        13,
    )


def test_duplicate_rows_across_shards_match_brute_force(spark):
    text = corpus.generate_text(5, 40)
    rows = [
        (1, " ".join(text.split()[:15])),
        *[(5, text)] * 300,
        (9, text),
        (10, "other words"),
    ]
    assert_matches_brute_force(spark, rows, 13, shard_bytes=5000)


def test_removes_only_duplicate_passages_and_preserves_other_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty  a\nb c  z\n"),
        (3, "x y\r\na b"),
        (4, "q a  b c "),
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.make_documents(spark, rows), "shard", "carried", "n_words", "a.b"
    )
    deduplicated = (
        remove_repeated_passages(input_df, window=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduplicated] == ["a b c", " x\ty  z\n", "", "q "]
    assert [row.removed for row in deduplicated] == [[], [(2, 3)], [(0, 4)], [(1, 3)]]
    assert [row.n_words for row in deduplicated] == [3, 6, 4, 4]
    assert {(row.shard, row.carried, row["a.b"]) for row in deduplicated} == {
        ("mine",) * 3
    }


def test_columns_of_any_type_pass_through(strained):
    input_df = corpus.make_documents(strained, [(1, "a b c"), (2, "d e f")]).selectExpr(
        "*",
        "timestamp'2020-01-02 03:04:05' AS fetched",
        "map('tags', array(1.5, doc_id)) AS notes",
        "struct(date'2020-01-02', X'00FF') AS origin",
        "NULL AS nothing",
    )
    deduplicated_df = remove_repeated_passages(input_df).select(*input_df.columns)
    assert (
        deduplicated_df.orderBy("doc_id").collect()
        == input_df.orderBy("doc_id").collect()
    )


def test_deduplicates_very_long_documents_and_words(spark):
    text = " ".join([*map(str, range(500_000)), "x" * 2_000_000])
    deduplicated_df = remove_repeated_passages(
        corpus.make_documents(spark, [(1, text), (2, text), (3, f"{text}y")])
    )
    assert sorted(deduplicated_df.select("n_removed").collect()) == [
        (0,),
        (500_000,),
        (500_001,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpus.make_documents(spark, [])).collect() == []


def test_rejects_window_smaller_than_two_words(spark):
    with pytest.raises(ConfigurationError):
        remove_repeated_passages(corpus.make_documents(spark, []), window=1)


def test_query_matches_reference_sql_and_scans_input_once(spark, tiny):
    actual_df = queries.repeated_passage_removal(spark, tiny)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tiny}/documents.parquet").create_view("documents")
        expected = connection.sql(
            get_job_sql(queries.repeated_passage_removal)
        ).fetchall()
    assert corpus.sort_rows(actual_df.collect()) == corpus.sort_rows(expected)
    final_plan = (
        actual_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
