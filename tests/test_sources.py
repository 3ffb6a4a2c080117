"""Round-trip tests for the landing file formats."""

import json

from strata.sources.csv_extracts import find_extracts, read_extract, write_extract
from strata.sources.json_pages import read_pages, write_pages
from strata.sources.landing import read_landed_files
from tests.support import assert_rows, create_df, rows

# Synthetic values chosen to expose quoting, escaping and parsing bugs in writers and readers.
EDGE_CASE_VALUES = [
    " padded ",
    "007",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "bare\rreturn",
    "\n",
    "#not a comment",
    "null",
    "text",
    "\N{GRINNING FACE}",
    "x" * 200_000,
    None,
]


def test_csv_round_trip_preserves_values_but_reads_empty_strings_as_null(
    spark, tmp_path
):
    data = [(text, text) for text in EDGE_CASE_VALUES] + [("text", "again"), ("", "")]
    write_extract(
        create_df(spark, "text string, again string", data).repartition(3),
        str(tmp_path),
        "notes",
    )
    extract_df = read_extract(spark, find_extracts(spark, str(tmp_path))["notes"])
    assert extract_df.columns == ["text", "again"]
    assert_rows(extract_df, [(first or None, second or None) for first, second in data])


def test_finds_extracts_by_file_extension(spark, tmp_path):
    (tmp_path / "Orders.CSV").write_text("id,zip\r\n1,01234\r\n")
    (tmp_path / "readme.txt").write_text("not an extract")
    extracts = find_extracts(spark, str(tmp_path))
    assert list(extracts) == ["Orders"]
    assert rows(read_extract(spark, extracts["Orders"])) == [("1", "01234")]
    assert find_extracts(spark, str(tmp_path / "missing")) == {}


def test_json_pages_respect_page_size_and_round_trip(spark, tmp_path):
    schema = "text string, run int"
    data = [(text, i % 2) for i, text in enumerate([*EDGE_CASE_VALUES, ""] * 2)]
    write_pages(
        create_df(spark, schema, data).coalesce(1),
        str(tmp_path),
        ["run"],
        rows_per_page=5,
    )
    assert (
        max(len(json.loads(page.read_text())) for page in tmp_path.rglob("part-*")) == 5
    )
    assert_rows(read_pages(spark, str(tmp_path), schema), data)
    assert_rows(
        read_pages(spark, str(tmp_path), schema, ["run=1", "run=9"]),
        [row for row in data if row[1] == 1],
    )
    assert read_pages(spark, str(tmp_path), schema, ["run=9"]).isEmpty()


def test_read_landed_files_returns_one_row_per_file(spark, tmp_path):
    area_dir = tmp_path / "the landing" / "bike_status" / "north side"
    area_dir.mkdir(parents=True)
    (area_dir / "one.json").write_text('[\n"é"]', encoding="utf-8")
    (area_dir / "one.json.partial").write_text("[")
    files_df = read_landed_files(spark, str(tmp_path / "the landing"), ["feed", "area"])
    assert rows(files_df, "file_path", "body") == [
        ("bike_status/north side/one.json", '[\n"é"]')
    ]
    assert rows(files_df, "feed", "area") == [("bike_status", "north side")]
