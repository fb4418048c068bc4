"""Small test corpora. All texts, languages and insults are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "sk ra tho en gr ul fj or vi nd".split(),
    "south": "la mi ño ca be za llo que ta ción".split(),
    "east": "жи ва ко ст ни ра до мы ле чу".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two  words",
    "12345 !!! ...",
    "  Leading and trailing\tspace,\r\nCRLF and \x00 a null \x1c byte  ",
    "İstanbul ΟΔΟΣ straße é ́accent no break wide　space",
    "漢字とかな 🙂🙂 𝔘𝔫𝔨𝔫𝔬𝔴𝔫 ᚠᚢᚦ",
    "it's <|endoftext|> <s> </s> <0x41> <unk>",
    "x" * 5000,
    "deep" + " " * 70 + "indent",
]


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_frame(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    return make_frame(
        spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string()
    )


def make_labels(
    spark: SparkSession, label_column: str, rows: Iterable[Sequence]
) -> DataFrame:
    return make_frame(spark, rows, doc_id=pa.int64(), **{label_column: pa.int32()})


def make_embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_frame(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(-1, 60_000), generate_text(-20_000, 30)],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(-30_000, 30)),
        (None, "no id"),
        (None, None),
    ]


def with_conflicting_columns(rows: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's own columns."""
    return rows.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
