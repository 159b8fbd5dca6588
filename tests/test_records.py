"""Tests for parsing CSV and JSON lines. The malformed lines are synthetic test data."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.comparison import assert_rows
from tillhouse.sources.inference import detect_header_drift, infer_columns
from tillhouse.sources.lines import extract_archived_headers, extract_archived_lines
from tillhouse.sources.records import find_malformed_records, parse_records


@pytest.fixture
def files(spark):
    def make_files_df(**contents: str):
        rows = [(name.replace("_", "."), content) for name, content in contents.items()]
        return spark.createDataFrame(rows, "file_path string, content string")

    return make_files_df


def values_by_line(files_df, schema_ddl: str) -> list[tuple]:
    records_df = parse_records(
        extract_archived_lines(files_df),
        StructType.fromDDL(schema_ddl),
        n="line_number",
    )
    return [tuple(row)[:-1] for row in records_df.orderBy("n").collect()]


def test_csv_quoting(files):
    cases = {
        'plain,"with, comma"': ("plain", "with, comma"),
        '"""quoted""",""""': ('"quoted"', '"'),
        '"",': (None, None),
        " a ,back\\slash\\": (" a ", "back\\slash\\"),
        '7" nail,b': ('7" nail', "b"),
        "lone\rreturn, ": ("lone\rreturn", " "),
        "only one": ("only one", None),
        "1,2,surplus": ("1", "2"),
        " ": (" ", None),
        "a,b": ("a", "b"),
        '"' + 'long "" ' * 20_000 + '",x': ('long " ' * 20_000, "x"),
    }
    content = "a,b\r\n" + "\r\n\n".join(cases)
    assert values_by_line(files(f_csv=content), "a string, b string") == list(
        cases.values()
    )


def test_json_line_must_be_single_complete_object(files):
    cases = {
        ' {"a": "x"} ': "x",
        '{"a": ""}': "",
        r'{"a": "\"é🎁\\ 12"}': '"é🎁\\ 12',
        '{"a": 1.50}': "1.50",
        '{"a": true}': "true",
        '{"b": {"a": "nested"}, "a": "outer"}': "outer",
        '{"a": [1.50, {"b": 2}]}': '[1.50,{"b":2}]',
        '{"A": "x"}': None,
        '{"a": null}': None,
        '{"a": "\uffffAnn\uffff_"}': "\uffffAnn\uffff_",
        r'{"a": "\uFFFF7 \\uffff"}': "\uffff7 \\uffff",
    }
    malformed = [
        '{"a": "x"',
        '{"a": "x"} 1',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"},{"a": "y"}',
        "null",
    ]
    malformed += [
        '[{"a": "x"}]',
        "{'a': 'x'}",
        '{"a": "x", "b": 01}',
        '{"a": "x", 1: 2}',
        "  ",
    ]
    malformed += [
        '{"a": "x"}]}',
        '{"a": "x"}] [{"a": "y"}',
        '{"a": "x"},{"\uffff":""}]}',
    ]
    files_df = files(f_json="\n".join([*cases, *malformed]))
    expected = [*cases.values(), *[None] * len(malformed)]
    assert values_by_line(files_df, "a string") == [(value,) for value in expected]
    malformed_df = find_malformed_records(extract_archived_lines(files_df)).select(
        "reason", "raw_line"
    )
    assert_rows(malformed_df, *(("broken_json", line) for line in malformed))


def test_numbers_are_never_trimmed_rounded_or_unquoted(files):
    cases = {
        "-3": (-3, Decimal("-3")),
        "2.5": (None, Decimal("2.5")),
        "2.505": (None, None),
        "1e2": (None, None),
        "2147483648": (None, Decimal("2147483648")),
        "9999999999999999.99": (None, Decimal("9999999999999999.99")),
        "10000000000000000": (None, None),
    }
    schema_ddl = "q int, m decimal(18, 2)"
    csv_content = "q,m\n" + "".join(
        f"{text},{text}\n" for text in [*cases, " 1", "1 ", "١"]
    )
    assert values_by_line(files(f_csv=csv_content), schema_ddl) == [
        *cases.values(),
        *[(None, None)] * 3,
    ]
    non_numeric = ['"1"', "[1]", "true", '"\uffff7"']
    json_content = "".join(
        f'{{"q": {text}, "m": {text}}}\n' for text in [*cases, *non_numeric]
    )
    assert values_by_line(files(f_json=json_content), schema_ddl) == [
        *cases.values(),
        *[(None, None)] * 4,
    ]


def test_timestamps_must_be_valid_and_match_format_specific_pattern(files):
    invalid = [
        "2025-02-30 10:00:00",
        "2025-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2025-01-01",
    ]
    csv_timestamp = "2024-03-10 02:30:00"
    json_timestamp = "2024-03-10T02:30:00"
    expected = [(datetime(2024, 3, 10, 2, 30),), *[(None,)] * 5]
    csv_content = "\n".join(["t", csv_timestamp, json_timestamp, *invalid])
    assert values_by_line(files(f_csv=csv_content), "t timestamp_ntz") == expected
    json_content = "\n".join(
        f'{{"t": "{text}"}}' for text in [json_timestamp, csv_timestamp, *invalid]
    )
    assert values_by_line(files(f_json=json_content), "t timestamp_ntz") == expected


def test_malformed_records_report_location_and_first_reason(files):
    files_df = files(
        f_csv="quantity,price\n1,2\n\nx\nx,y,z\nx,y\n,\n", g_json='\n{"price": ""}'
    )
    assert_rows(
        find_malformed_records(extract_archived_lines(files_df)),
        ("f.csv", 4, "too_few_fields", None, "x"),
        ("f.csv", 5, "too_many_fields", None, "x,y,z"),
        ("f.csv", 6, "ill_typed", "price,quantity", "x,y"),
        ("g.json", 2, "ill_typed", "price", '{"price": ""}'),
    )


def test_large_file_preserves_line_numbers(files):
    files_df = files(f_csv="quantity,city\n" + f"1,{'x' * 500}\n" * 5000 + "two,x")
    assert_rows(
        find_malformed_records(extract_archived_lines(files_df)).select("line_number"),
        (5002,),
    )


def test_single_nonconforming_value_widens_inferred_type(files):
    files_df = files(
        f_csv="count,amount,zip,at,unused\n1,1,12345,2025-01-01 00:00:00,\n",
        g_csv="zip,amount,count\n02134,-0.5,-7\n",
    )
    assert_rows(
        infer_columns(extract_archived_lines(files_df)).select(
            "column_name", "inferred_type", "file_count"
        ),
        ("count", "integer", 2),
        ("amount", "double", 2),
        ("zip", "string", 2),
        ("at", "timestamp", 1),
        ("unused", "string", 1),
    )


def test_header_drift(files):
    files_df = files(
        same_csv='"a",b\r\n1,2',
        swapped_csv="b,a",
        twice_csv="a,a,b",
        other_csv="z,B,a,z",
    )
    assert_rows(
        detect_header_drift(extract_archived_headers(files_df), ["a", "b"]),
        ("swapped.csv", "", "", True),
        ("twice.csv", "", "", True),
        ("other.csv", "b", "B,z", False),
    )
