"""Tests for reading CSV files. Names, addresses and malformed lines are synthetic test data."""

import csv
import os
from datetime import date, datetime
from itertools import product

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import assert_same_rows, extracts, settings, collect_sorted_tuples
from vaultloom import shop
from vaultloom.sources import csv_files
from vaultloom.sources.extracts import read_file_table


def reference_parse_csv_line(line: str) -> list[str | None] | None:
    """Parse a line with Python's csv module. Return None if no valid quoting of its fields reproduces the line."""
    fields = next(csv.reader([line]))
    quoting_options = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if set(field) & set('",') else [field]),
        ]
        for field in fields
    ]
    is_valid = any(
        ",".join(candidate) == line for candidate in product(*quoting_options)
    )
    return [field or None for field in fields] if is_valid else None


def test_folder_and_file_table_readers_return_same_lines(spark, odd_folder, tmp_path):
    for file in generate_edge_case_tables()["extract_files"].to_pylist():
        path = tmp_path / f"branch {file['file_id']}" / f"{file['source_name']}.csv"
        path.parent.mkdir()
        path.write_bytes((file["file_text"] or "").encode())
    for source in (shop.CUSTOMERS, shop.RETURNS):
        table_lines_df = csv_files.extract_file_table_lines(
            csv_files.filter_files_by_source(read_file_table(spark, odd_folder), source)
        )
        folder_lines_df = csv_files.read_folder_lines(spark, str(tmp_path), source)
        assert collect_sorted_tuples(
            folder_lines_df, "header", "line_no", "line"
        ) == collect_sorted_tuples(table_lines_df, "header", "line_no", "line")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "salesOrder.csv").write_text(
        "OrderID\n" + "".join(f"O{n}\n" for n in range(2, 3000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = csv_files.read_folder_lines(spark, str(tmp_path), shop.ORDERS)
        assert collect_sorted_tuples(lines_df, "line_no", "line") == [
            (n, f"O{n}") for n in range(2, 3000)
        ]


def test_load_ts_uses_folder_date_and_falls_back_to_modification_time(spark, tmp_path):
    for folder in ("2025-03-03", "latest"):
        path = tmp_path / folder / "salesOrder.csv"
        path.parent.mkdir()
        path.write_text("OrderID\nO1\n")
        os.utime(path, (86_400, 86_400))
    load_timestamps = collect_sorted_tuples(
        csv_files.read_folder_lines(spark, str(tmp_path), shop.ORDERS), "load_ts"
    )
    assert load_timestamps == [(datetime(1970, 1, 2),), (datetime(2025, 3, 3),)]


def test_since_filter_prunes_files_from_earlier_loads(spark, tmp_path):
    for day in ("2025-03-03", "2025-03-10"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "salesOrder.csv").write_text(f"OrderID\n{day}")
    lines_df = csv_files.read_folder_lines(
        spark, str(tmp_path), shop.ORDERS, since=datetime(2025, 3, 10)
    )
    (tmp_path / "2025-03-03" / "salesOrder.csv").unlink()
    assert collect_sorted_tuples(lines_df, "line") == [("2025-03-10",)]


def test_export_round_trip_preserves_values(spark, tmp_path):
    values = [
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "#a",
        "null",
        "﻿",
    ]
    values += ["\t", "a\0b", "\U0001f4e6", "long " * 50_000]
    orders_df = extracts(
        spark,
        shop.ORDERS,
        *[(1, value, value, None, date(1, 1, 1), -1) for value in values],
    )
    csv_files.write_export(orders_df, str(tmp_path / "export"))
    assert_same_rows(
        csv_files.read_export(spark, str(tmp_path / "export"), shop.ORDERS), orders_df
    )
