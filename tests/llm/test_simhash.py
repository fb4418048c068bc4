from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from orderloom.llm import queries, simhash
from tests.llm import brute_force, corpus


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def expected_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    components = brute_force.find_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    component_ids = {}
    for doc_id, fingerprint in sorted(
        (n, fingerprint)
        for (n, _), fingerprint in zip(rows, fingerprints)
        if n is not None
    ):
        component_ids.setdefault(components[fingerprint], doc_id)
    return [
        (row[0], fingerprint, component_ids.get(components[fingerprint]))
        for row, fingerprint in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows():
    original = corpus.generate_text(7, 900)
    near_duplicates = [
        (n, f"{original} {corpus.generate_text(n, n % 9)}") for n in range(100, 140)
    ]
    duplicates = [
        (
            n,
            (
                corpus.generate_text(8, 40).upper()
                if n % 2
                else corpus.generate_text(8, 40)
            ),
        )
        for n in range(50)
    ]
    return [
        *near_duplicates,
        *duplicates,
        (None, original),
        *corpus.make_edge_case_rows(),
    ]


def test_groups_match_brute_force(strained, rows):
    input_df = corpus.with_conflicting_columns(
        corpus.make_documents(strained, rows), "fingerprint", "member", "leader"
    )
    actual = simhash.find_near_duplicate_groups(input_df).collect()
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert corpus.sort_rows(actual_unsigned) == corpus.sort_rows(expected_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 5


def test_deduplication_keeps_one_unchanged_row_per_group(spark, rows):
    input_df = corpus.with_conflicting_columns(
        corpus.make_documents(spark, rows), "member", "_row", "leader"
    )
    deduplicated = simhash.drop_near_duplicates(input_df)
    assert deduplicated.columns == input_df.columns
    deduplicated = deduplicated.collect()
    assert set(deduplicated) <= set(input_df.collect())
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in expected_groups(rows)
        if doc_id == component_id
    }
    actual = [(row.doc_id, brute_force.simhash(row.text)) for row in deduplicated]
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "block_size"), [(0, 50), (2, 7), (2, 5000), (6, 100)]
)
def test_index_edges_produce_same_components_as_brute_force(
    spark, distance, block_size
):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63, 1}
    for _ in range(60):
        fingerprint = rng.getrandbits(rng.choice([12, 64]))
        for _ in range(25):
            fingerprint ^= 1 << rng.randrange(64)
            if rng.random() < 0.6:
                fingerprints.add(fingerprint)
    signed_fingerprints = [
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    ]
    fingerprints_df = corpus.make_frame(
        spark, zip(signed_fingerprints), fingerprint=pa.int64()
    )
    edges = simhash.find_fingerprint_edges(
        fingerprints_df, distance, block_size
    ).collect()
    expected = brute_force.find_components(
        signed_fingerprints, find_pairs_within_distance(signed_fingerprints, distance)
    )
    assert brute_force.find_components(signed_fingerprints, edges) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(corpus.make_documents(spark, [])).collect()
        == []
    )


def test_query_formats_fingerprints_as_16_hex_digits(spark, tiny):
    rows = (
        queries.read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_groups(rows)
    ]
    actual = queries.simhash_groups(spark, tiny).collect()
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


def test_drop_near_duplicates_shuffles_text_once(strained, tiny, capsys):
    documents_df = queries.read_table(strained, tiny, "documents")
    simhash.drop_near_duplicates(documents_df).explain("formatted")
    exchanges = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert sum("text#" in node or "row#" in node for node in exchanges) == 1
