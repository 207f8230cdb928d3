"""Reference lists read from CSV files with other column orders, names and odd values."""

from __future__ import annotations

from ferrolink.sources.reference_lists import column_places, filled_values, read_list

COLUMNS = ["id", "name", "note", "urls_latest", "location_country_code"]


def test_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    text = '﻿location.country_code, URLs.latest ,extra,name,id\nFR,http://a/x.zip,1," Réseau, ""Nord""\nSud ",tc-1\n,,2,,tc-2\n,,2,,tc-2\n'
    path.write_text(text, encoding="utf-8")
    rows = read_list(spark, str(path), COLUMNS)
    assert rows.columns == COLUMNS
    want = [("tc-1", ' Réseau, "Nord"\nSud ', None, "http://a/x.zip", "FR")] + [("tc-2", None, None, None, None)] * 2
    assert sorted(map(tuple, rows.collect())) == want
    cells = sorted(map(tuple, filled_values({"catalog": rows}).collect()))
    assert cells == [
        ("catalog", "tc-1", "id", "tc-1"),
        ("catalog", "tc-1", "location_country_code", "FR"),
        ("catalog", "tc-1", "name", ' Réseau, "Nord"\nSud '),
        ("catalog", "tc-1", "urls_latest", "http://a/x.zip"),
        ("catalog", "tc-2", "id", "tc-2"),
        ("catalog", "tc-2", "id", "tc-2"),
    ]


def test_missing_and_empty_files_have_no_rows(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    for name in ("empty.csv", "none.csv"):
        rows = read_list(spark, str(tmp_path / name), COLUMNS)
        assert rows.columns == COLUMNS and rows.count() == 0


def test_first_of_equal_names_counts():
    assert column_places(["ID", "id", "urls.latest"], COLUMNS) == {"id": 0, "urls_latest": 2}
