"""Tests for reading CSV files from disk and the archive table. Edge-case strings are synthetic."""

from __future__ import annotations

import csv
import io
import logging
import re
from datetime import datetime
from fnmatch import fnmatchcase

import pytest

from orderloom import Inputs, quality, schemas, warehouse
from orderloom.errors import MalformedInputError, MissingColumnError, MissingInputError
from orderloom.functions.parsing import NULL_MARKERS
from orderloom.quality.exports import SCAN_PROBLEMS
from orderloom.sources import csv_files
from orderloom.sources.parquet_tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, query, collect_rows
from tests.datasets import write_inputs

BOM = csv_files.BYTE_ORDER_MARK
EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "\\",
    'a\\"b',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "end\r",
]
EDGE_CASE_TEXTS += [
    " padded ",
    " ",
    "\n",
    "a\n\nb",
    "#x",
    "\x00",
    "😀 a\N{COMBINING TILDE}",
]
EDGE_CASE_TEXTS += ['long, "x"\n' * 20_000]


def typed(field: str | None, data_type: str) -> object:
    if field is None or field in NULL_MARKERS:
        return None
    if data_type == "string":
        return field
    try:
        if data_type == "timestamp_ntz":
            timestamp = datetime.fromisoformat(field)
            return timestamp if str(timestamp) == field else None
        number = float(field) if re.fullmatch(r"[-+.eE0-9 ]+", field) else None
    except ValueError:
        return None
    if data_type == "int" and number is not None:
        return int(number) if number.is_integer() else None
    return number


def expected_archive_rows(folder: str, export: schemas.Input) -> list[tuple]:
    file_by_folder = {}
    for path, content in sorted(query(folder, "FROM raw_csv_files")):
        parent, _, name = path.rpartition("/")
        if fnmatchcase(name, f"*{export.keyword}*.csv"):
            file_by_folder.setdefault(
                parent, (path, content.removeprefix(BOM).lstrip("\r\n"))
            )
    csv.field_size_limit(2**24)
    rows = []
    for path, content in file_by_folder.values():
        reader = csv.DictReader(io.StringIO(content, newline=""))
        if set(export.columns) <= set(reader.fieldnames or ()):
            for record in reader:
                rows.append(
                    (
                        path,
                        *(
                            typed(record[c], data_type)
                            for c, data_type in export.types.items()
                        ),
                    )
                )
    return rows


@pytest.mark.parametrize("export", schemas.EXPORTS, ids=lambda export: export.keyword)
def test_every_export_is_scanned_from_the_archive(spark, large, export):
    scanned_df = quality.csv_keyword_scan(spark, large, export=export.keyword)
    assert scanned_df.dtypes == [("file_path", "string"), *export.types.items()]
    assert_same_rows(scanned_df, expected_archive_rows(large, export))


def to_csv_text(rows: list[list], line_ending: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(rows)
    return buffer.getvalue()


def test_archive_scan_handles_edge_case_files(spark, tmp_path, caplog):
    header = ["note", *reversed(schemas.REVIEWS.columns)]
    records = [["x", "", "", text, "NA", "5.0", "o", "r"] for text in EDGE_CASE_TEXTS]
    standard_header = ",".join(schemas.REVIEWS.columns)
    files = {
        "a/order_reviews (2).csv": BOM
        + "\r\n"
        + to_csv_text([header, *records], "\r\n"),
        "a/order_reviews.csv": f"{standard_header}\nloses,to,the copy",
        "a/b/order_reviews.csv": f'{standard_header}\n\nshort\n\n"",5" disk,"N/A"\n,,,,,,\nlast,"one"',
        "order_reviews.csv": f"{standard_header}\nno,folder\n",
        "header only/order_reviews.csv": standard_header,
        "empty/order_reviews.csv": "",
        "lacking/order_reviews.csv": "review_id,order_id\nr,o\n",
        "other/order_reviews.CSV": f"{standard_header}\nr,o\n",
        "order_reviews/x.csv": f"{standard_header}\nr,o\n",
    }
    archive = [{"file_path": path, "file_text": text} for path, text in files.items()]
    folder = write_inputs(tmp_path / "in", {schemas.CSV_ARCHIVE: archive})

    with caplog.at_level(logging.WARNING):
        scanned_rows = collect_rows(quality.csv_keyword_scan(spark, folder, tmp_path))
    assert len(scanned_rows) == len(records) + 5
    assert_same_rows(scanned_rows, expected_archive_rows(folder, schemas.REVIEWS))
    assert dict(
        collect_rows(
            read_table(spark, tmp_path, SCAN_PROBLEMS).select("folder", "status")
        )
    ) == {
        "empty": "missing_columns",
        "lacking": "missing_columns",
        "other": "missing_file",
        "order_reviews": "missing_file",
    }
    assert "order_reviews" in caplog.text
    assert_matches_sql(
        quality.raw_file_check(spark, folder), quality.raw_file_check, folder
    )


def test_missing_processed_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="dim_seller"):
        csv_files.read_csv(spark, str(tmp_path), schemas.DIM_SELLER)


def read_sellers(spark, folder) -> list[tuple]:
    return sorted(collect_rows(Inputs.from_folder(spark, folder).sellers))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_export_is_found_by_keyword_and_columns_are_mapped_by_header(
    spark, tmp_path, ending
):
    folder = tmp_path / "drop [1]"
    folder.mkdir()
    header = [
        "seller_state",
        "Seller_City",
        "seller_city",
        "seller_zip_code_prefix",
        "seller_id",
    ]
    records = [
        ["NULL", "x", f"two{ending}lines", "01037", "s1"],
        [],
        ["AA", "", ' a\\"b ', "?", "s2"],
    ]
    content = BOM + to_csv_text([header, *records], ending).rstrip()
    (folder / "shop_sellers (2).csv").write_bytes(content.encode())
    for ignored_file in ("shop_sellers.csv", "a_sellers.csv.bak", "a_sellers.CSV"):
        (folder / ignored_file).write_text(to_csv_text([header, ["rival"] * 5], "\n"))
    assert read_sellers(spark, folder) == [
        ("s1", 1037, f"two{ending}lines", None),
        ("s2", None, ' a\\"b ', "AA"),
    ]


@pytest.fixture
def read_as_large(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "10000")

    def read(content: str):
        (tmp_path / "sellers.csv").write_bytes(content.encode())
        return csv_files.read_export(
            session, str(tmp_path / "sellers.csv"), schemas.SELLERS
        )

    return read


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "cities", [['one, "line"'] * 3_000, EDGE_CASE_TEXTS[:-1] * 200 + EDGE_CASE_TEXTS]
)
def test_large_export_is_split_across_partitions(read_as_large, cities, ending):
    rows = [(f"s{n:04}", str(n), city, city[:3]) for n, city in enumerate(cities)]
    sellers = read_as_large(
        BOM + to_csv_text([schemas.SELLERS.columns, [], *rows], ending)
    )
    assert sorted(collect_rows(sellers)) == rows
    assert sellers.selectExpr("spark_partition_id()").distinct().count() > 4


def test_large_export_handles_quote_in_unquoted_field(read_as_large):
    rows = [(f"s{n:04}", str(n), "two\nlines", "AA") for n in range(1_000)]
    header = ",".join(schemas.SELLERS.columns)
    sellers = read_as_large(f'{header}\na,1,5" disk,AA\n' + to_csv_text(rows, "\n"))
    assert sorted(collect_rows(sellers)) == [("a", "1", '5" disk', "AA"), *rows]
    assert sellers.selectExpr("spark_partition_id()").distinct().count() > 1


HEADER = ",".join(schemas.SELLERS.columns)


@pytest.mark.parametrize("block_bytes", ["7", "1g"])
@pytest.mark.parametrize("city", ["one line", 'three\n""\nlines'])
def test_parsed_rows_are_independent_of_partition_size(
    spark, tmp_path, block_bytes, city
):
    parts_dir = tmp_path / "sellers.csv"
    parts_dir.mkdir()
    (parts_dir / "crlf_header").write_bytes(
        f'{HEADER}\r\na,1,"a\rb",AA\nb,2,"{city}",BB\n'.encode()
    )
    (parts_dir / "lf_header").write_bytes(
        f'{HEADER}\nc,3,5" disk,CC\r\n{HEADER}\r\n  \r\n'.encode()
    )
    (parts_dir / "reordered").write_text(
        ",".join(reversed(schemas.SELLERS.columns)) + "\nDD,x,4,d,"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    assert_same_rows(
        csv_files.read_export(session, str(parts_dir), schemas.SELLERS),
        [
            ("a", "1", "a\rb", "AA"),
            ("b", "2", city.replace('""', '"'), "BB"),
            ("c", "3", '5" disk', "CC"),
            tuple(schemas.SELLERS.columns),
            ("  ", None, None, None),
            ("d", "4", "x", "DD"),
        ],
    )


def test_header_and_records_can_use_different_line_endings(spark, tmp_path):
    records = "".join(f"s{n},{n},city,AA\n" for n in range(1_000))
    (tmp_path / "sellers.csv").write_bytes(f"{HEADER}\r\n{records}".encode())
    assert len(read_sellers(spark, tmp_path)) == 1_000


@pytest.mark.parametrize(
    ("records", "problem"),
    [("a,1,x,AA,lost", "longer than"), ('a,1,"x,AA\nb,2', "ends inside")],
)
def test_malformed_file_error_includes_file_name(spark, tmp_path, records, problem):
    (tmp_path / "sellers.csv").write_text(f"{HEADER}\n{records}\n")
    with pytest.raises(MalformedInputError, match=f"sellers.csv .*{problem}"):
        read_sellers(spark, tmp_path)


@pytest.mark.parametrize("content", ["", "seller_id,seller_city\ns1,alpha\n"])
def test_missing_column_error_includes_column_names(spark, tmp_path, content):
    (tmp_path / "sellers.csv").write_text(content)
    with pytest.raises(MissingColumnError, match="raw_sellers lacks .*seller_state"):
        read_sellers(spark, tmp_path)
