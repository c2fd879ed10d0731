"""Test CSV and JSON round trips using synthetic edge-case strings."""

import json
from datetime import datetime
from itertools import product

import pytest

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.jobs.exports import ingest_reviews
from stallwatch.quality.inventory import profile_columns, profile_tables
from stallwatch.sources.files import NULL_TOKENS, read_csv, write_csv, write_json
from stallwatch.sources.marketplace import Marketplace
from stallwatch.sources.schemas import TABLE_SCHEMAS
from tests import marketplaces
from tests.comparison import assert_same_rows

SPECIAL_TOKENS = ['"', ",", "\\", "\n", "\r\n", "\t", " ", "#", "é😀"]
EDGE_CASE_STRINGS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in product(SPECIAL_TOKENS, repeat=size)
]
EDGE_CASE_STRINGS += ['long, "quoted"\n' * 5000, "NA ", "nUll"]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [
        (text, i / 7, text)
        for i, text in enumerate([*EDGE_CASE_STRINGS, "NA", "\r", None])
    ]
    schema = {"first": "string", "number": "double", "last": "string"}
    df = create_local_dataframe(spark, rows, "first string, number double, last string")
    for _ in range(2):
        write_csv(df, str(tmp_path))
    assert set(read_csv(spark, str(tmp_path), schema).collect()) == set(rows)


@pytest.mark.parametrize("line_ending", ["\n", "\r\n", "\r"])
def test_ingest_preserves_reviews_from_external_csv_writer(
    spark, tmp_path, line_ending
):
    columns = TABLE_SCHEMAS["order_reviews"]
    answered_at = datetime(2023, 3, 12, 2, 30, 0, 123456)

    def make_reviews(comments):
        return [
            dict(
                zip(
                    columns,
                    (f"r{i}", "007", 6.5, text, text, None, answered_at),
                    strict=True,
                )
            )
            for i, text in enumerate(comments)
        ]

    tables = {"order_reviews": make_reviews([*EDGE_CASE_STRINGS, "", *NULL_TOKENS])}
    marketplaces.write_as_csv(tables, tmp_path, line_ending)
    loaded_df = ingest_reviews(
        spark, str(tmp_path / "order_reviews.csv"), str(tmp_path / "table")
    )
    expected = make_reviews([*EDGE_CASE_STRINGS, None, *(None for _ in NULL_TOKENS)])
    assert_same_rows(loaded_df.collect(), [row.values() for row in expected])


@pytest.mark.parametrize("single_line", [(), ("sellers",)])
def test_resolves_columns_by_name_in_spreadsheet_export(spark, tmp_path, single_line):
    text = '\ufeffseller_state,note,seller_id,seller_city\r\nNA,x,007," a,b"\r\nLK,y,008,\r\n'
    (tmp_path / "shops.csv").write_bytes(text.encode())
    market = Marketplace.from_csv(
        spark,
        str(tmp_path),
        tables=["sellers"],
        file_names={"sellers": "shops.csv"},
        single_line=single_line,
    )
    assert market.sellers.collect() == [
        ("007", None, " a,b", None),
        ("008", None, None, "LK"),
    ]
    assert sorted(
        row[1:] for row in profile_columns(market, ["sellers"]).collect()
    ) == [
        ("seller_city", 2, 1, 1, 4),
        ("seller_id", 2, 0, 2, 6),
        ("seller_state", 2, 1, 1, 2),
        ("seller_zip_code_prefix", 2, 2, 0, 0),
    ]


def test_large_single_line_csv_is_split_across_partitions(spark, tmp_path, configure):
    csv_body = "".join(f"{i},a,b,c,d,e\n" for i in range(20_000))
    (tmp_path / "sellers.csv").write_text(
        f"seller_id,seller_city,seller_state,x,y,z\n{csv_body}"
    )
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    market = Marketplace.from_csv(
        spark, str(tmp_path), tables=["sellers"], single_line=["sellers"]
    )
    assert market.sellers.selectExpr("spark_partition_id()").distinct().count() > 3
    assert profile_tables(market.staged(["sellers"]), ["sellers"]).collect() == [
        ("sellers", 20_000, 6)
    ]


def test_parses_integers_formatted_as_floats(spark, tmp_path):
    (tmp_path / "counts.csv").write_text("n\n10\n10.0\n-3.0\n1.5\nmany\n")
    rows = read_csv(spark, str(tmp_path), {"n": "bigint"}).collect()
    assert [row.n for row in rows] == [10, 10, -3, None, None]


def test_errors_list_missing_files_and_columns(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_id,seller_city\n")
    with pytest.raises(FileNotFoundError, match=r"market_orders\.csv.*products\.csv"):
        Marketplace.from_csv(spark, str(tmp_path))
    with pytest.raises(ValueError, match="seller_state"):
        Marketplace.from_csv(spark, str(tmp_path), tables=["sellers"]).table("sellers")


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_json_has_explicit_nulls_and_no_nan(spark, tmp_path):
    rows = [(1, 'say "é"', float("nan")), (2, None, 0.1 + 0.2)]
    write_json(
        create_local_dataframe(spark, rows, "id int, text string, x double"),
        str(tmp_path),
        ["id"],
    )
    part_files = sorted(tmp_path.glob("part-*"))
    lines = "".join(path.read_text("utf-8") for path in part_files).splitlines()
    assert [json.loads(line) for line in lines] == [
        {"id": 1, "text": 'say "é"', "x": None},
        {"id": 2, "text": None, "x": 0.1 + 0.2},
    ]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"
