"""Tests that CSV records reassembled from lines match a single-pass parse of the whole file."""

from __future__ import annotations

import random
import re
from unittest.mock import Mock

import pytest

from headroom.functions.text import CSV_FIELD_PATTERN
from headroom.sources import sheet
from headroom.sources.sheet import read_sheet
from tests.support import get_physical_plan, to_sorted_rows, settings_of

# Matches a correctly quoted record, which may span lines, and falls back to one physical line.
RECORD_PATTERN = rf"((?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN}))*+|[^\r\n]*+)(?:\r\n|\r|\n|\Z)"


@pytest.mark.parametrize(
    ("length", "split_bytes"), [(0, 1000), (600, 7), (20_000, 1000), (20_001, 1 << 20)]
)
def test_parses_random_mix_of_quotes_and_line_breaks(
    spark, tmp_path, length, split_bytes
):
    # Synthetic, deliberately malformed CSV.
    tokens = ['"', '""', ',"', '",', ",", "a", "é", "\n", "\n", "\r\n", "\r"]
    text = "".join(random.Random(length).choices(tokens, k=length))
    (tmp_path / "sheet.csv").write_bytes(text.encode())
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        records = sorted(to_sorted_rows(read_sheet(spark, str(tmp_path / "sheet.csv"))))
    assert records == [
        (index, record)
        for index, record in enumerate(re.findall(RECORD_PATTERN, text))
        if index and record
    ]


@pytest.mark.parametrize("ending", ['",end', "never closed"])
def test_quoted_field_spans_splits_without_per_file_window(
    spark, tmp_path, monkeypatch, ending
):
    # Synthetic CSV with a 200-line field containing blank lines and escaped quotes.
    text = 'header\n1,"begin\n' + 'say ""hi""\n\n' * 100 + f"{ending}\n2,last"
    (tmp_path / "sheet.csv").write_text(text)
    monkeypatch.setattr(
        sheet, "materialize", materialize_spy := Mock(wraps=sheet.materialize)
    )
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        records_df = read_sheet(spark, str(tmp_path / "sheet.csv"))
        lines_df = materialize_spy.call_args.args[0]
        assert lines_df.select("split").distinct().count() > 10
    expected = [
        (index, record)
        for index, record in enumerate(re.findall(RECORD_PATTERN, text))
        if index and record
    ]
    assert sorted(to_sorted_rows(records_df)) == expected and len(expected) == (
        103 if ending == "never closed" else 2
    )
    window_keys = re.findall(
        r"windowspecdefinition\((\w+)#\w+, (\w+)#",
        get_physical_plan(lines_df) + get_physical_plan(records_df),
    )
    assert set(window_keys) == {("file", "split")}


def test_reads_directory_as_separate_sheets_or_parts_of_one_sheet(spark, tmp_path):
    (tmp_path / "a.csv").write_text('header\n1,"two\n')
    (tmp_path / "b.csv").write_text('lines"\n2,last\n')
    assert to_sorted_rows(read_sheet(spark, str(tmp_path))) == [
        (1, '1,"two'),
        (1, "2,last"),
    ]
    assert to_sorted_rows(read_sheet(spark, str(tmp_path), in_pieces=True)) == [
        (1, '1,"two\nlines"'),
        (2, "2,last"),
    ]
