"""Tests for CSV ingestion, compared against a line-by-line reference using Python's csv module."""

import csv
import re

import pytest

from statmarts.plans.staging import DELIVERED_BATTING, REJECTED_LINES, stage_deliveries
from statmarts.schemas import get_column_types
from statmarts.sources import deliveries
from statmarts.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows, rows_of
from tests.sample_data import read_rows

BATTING_COLUMN_TYPES = get_column_types("batting")

# Synthetic, deliberately malformed CSV files.
EDGE_CASE_CSV_FILES = {
    "empty": "",
    "header only": "playerID,AB\r\n",
    "no header": "\na\na,b",
    "marks": '﻿"AB",2b,playerID\r\n1,2,﻿a\r\n\r\n \r\nAB,2b,playerID\r\n3,4,"b"',
    "numbers": "playerID,HR\n"
    + "\n".join(
        f"a,{n}"
        for n in [" 7 ", "-0", "007", "+1", "-", "1.0", "1e3", "\t1", "٣", "1 2"]
    )
    + "".join(
        f"\na,{n}" for n in [2**63 - 1, 2**63, -(2**63), "0" * 30 + "1", "1 ", "1\r"]
    ),
    "quotes": 'notes,playerID,edition\n"a,""b"",",""""," 5"\n,"",\nx,y,"1,0"\n,,\n,\n,,,\n'
    + '"'
    + 'long ""note"", ' * 5000
    + '", z ,9',
}


def parse_csv_reference(file_name, text):
    header, *lines = re.split(r"\r?\n", text.removeprefix("﻿"))
    columns = [field.lower() for field in next(csv.reader([header])) or [""]]
    columns = [{"2b": "h2b", "3b": "h3b"}.get(column, column) for column in columns]
    for line_no, line in enumerate(lines, 2):
        if not line:
            continue
        fields = next(csv.reader([line])) if '"' in line else line.split(",")
        values = {
            column: dict(zip(columns, fields)).get(column) or None
            for column in BATTING_COLUMN_TYPES
        }
        status = "ok"
        for column in (
            column
            for column in BATTING_COLUMN_TYPES
            if BATTING_COLUMN_TYPES[column] == "bigint"
        ):
            raw_value = (values[column] or "").strip(" ")
            is_bigint = (
                re.fullmatch("-?[0-9]+", raw_value)
                and -(2**63) <= int(raw_value) < 2**63
            )
            values[column] = int(raw_value) if is_bigint else None
            status = "bad_value" if raw_value and not is_bigint else status
        status = status if len(fields) == len(columns) else "bad_shape"
        yield file_name, line_no, line, status, *(
            v if status == "ok" else None for v in values.values()
        )


@pytest.mark.parametrize("lines_per_block", [3, deliveries.LINES_PER_BLOCK])
def test_validates_and_casts_every_line(
    table, small_source, monkeypatch, lines_per_block
):
    monkeypatch.setattr(deliveries, "LINES_PER_BLOCK", lines_per_block)
    files = read_rows(small_source, "batting_files")
    files += [
        {"file_name": name, "csv_text": text}
        for name, text in EDGE_CASE_CSV_FILES.items()
    ]
    expected = [row for file in files for row in parse_csv_reference(*file.values())]
    assert {row[3] for row in expected} == {"ok", "bad_shape", "bad_value"}
    lines_df = deliveries.split_csv_lines(table("batting_files", files))
    assert_same_rows(deliveries.parse_batting_lines(lines_df), expected)


def test_large_file_is_split_across_tasks(spark, tmp_path, settings):
    text = "HR,playerID\r\n" + "".join(
        f"{n},p{n}\r\n" + "\n" * (n % 3) for n in range(2000)
    )
    (tmp_path / "large.csv").write_bytes(text.encode())
    with settings({"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = deliveries.read_deliveries(spark, str(tmp_path))
    assert lines_df.select("block").distinct().count() > 5
    expected = parse_csv_reference(f"file:{tmp_path}/large.csv", text)
    assert_same_rows(deliveries.parse_batting_lines(lines_df), expected)


def test_stages_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    csv_path = tmp_path / "final.csv"
    csv_path.write_bytes("﻿HR,playerID\r\n2,é\r\nn/a,b\r\n".encode())
    root = str(tmp_path / "warehouse")
    stage_deliveries(
        deliveries.read_deliveries(spark, f"{tmp_path}/*.csv"), Warehouse(spark, root)
    )
    warehouse = Warehouse(spark, root)
    staged_df = warehouse.read(DELIVERED_BATTING).drop("file_name", "line_no")
    assert staged_df.dtypes == list(BATTING_COLUMN_TYPES.items())
    assert rows_of(staged_df.select("playerid", "hr", "ab")) == [("é", 2, None)]
    assert rows_of(warehouse.read(REJECTED_LINES)) == [
        (f"file:{csv_path}", 3, "bad_value", "n/a,b")
    ]
