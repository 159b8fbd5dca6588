"""Test data builders. All names, addresses and malformed records are synthetic."""

import csv
import io
import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.schema import ADDRESS, BUYER, PRODUCT, SALES_COLUMNS

MONEY = pa.decimal128(18, 2)
TIME = pa.timestamp("us")
COLUMN_TYPES = {
    **dict.fromkeys(("price", "discount", "total_amount"), MONEY),
    **dict.fromkeys(
        ("transaction_date", "inserted_timestamp", "arrived_at", "landed_at"), TIME
    ),
    **dict.fromkeys(("quantity", "year", "month", "day"), pa.int32()),
    **dict.fromkeys(("notice_id", "size_bytes", "entry_id"), pa.int64()),
    "date_key": pa.date32(),
}
MEASURES = ("quantity", "price", "discount", "total_amount", "payment_method")
TABLE_COLUMNS = {
    "sales_raw": (*SALES_COLUMNS, "filesource", "inserted_timestamp"),
    "file_arrivals": ("notice_id", "file_path", "arrived_at", "size_bytes"),
    "landing_files": ("file_path", "landed_at", "content"),
    "landing_tree": ("file_path", "landed_at", "content"),
    "address_entries": ("entry_id", *ADDRESS),
    "mart_location": ("location_key", *ADDRESS),
    "mart_customer": ("customer_key", "location_key", *BUYER),
    "mart_product": ("product_key", *PRODUCT),
    "mart_date": ("date_key", "year", "month", "day"),
    "mart_fact": (
        "transaction_id",
        *("customer_key", "product_key", "location_key", "date_key"),
        *MEASURES,
    ),
}

DEFAULT_SALE = {
    "transaction_id": "T1",
    "transaction_date": "2024-01-01 09:00:00",
    "customer_name": "Ann",
    "email": "ann@example.com",
    "delivery_address": "1 Oak St",
    "city": "Boston",
    "state": "MA",
    "zip_code": "02134",
    "product_id": "P1",
    "product_name": "Pen",
    "category": "Office",
    "price": "10.00",
    "quantity": 1,
    "discount": "0.00",
    "total_amount": "10.00",
    "payment_method": "card",
    "filesource": "a.csv",
    "inserted_timestamp": "2024-01-05 00:00:00",
}

HEADER = ",".join(SALES_COLUMNS)

# Eight records, few enough to verify by hand; the last two are invalid.
SAMPLE_SALES_CSV = f"""{HEADER}
T1,2024-01-01 09:00:00,Ann,a@x.test,1 Oak St,Boston,MA,02134,P1,Pen,Office,10.00,2,1.00,19.00,card
T1,2024-01-01 09:00:00,Ann,a@x.test,1 Oak St,Boston,MA,02134,P2,Pad,Office,5.00,1,0.00,5.00,card
T2,2024-01-01 23:59:59,Bo,b@x.test,2 Elm St,Boston,MA,02134,P3,Mug,Home,8.00,1,,8.00,cash
T3,2024-01-03 00:00:00,Ann,a@x.test,9 Bay Rd,Austin,TX,73301,P1,Pen,Office,12.00,1,2.00,10.00,card
T4,,Bo,b@x.test,2 Elm St,Boston,MA,02134,P3,Mug,Home,8.00,2,0.00,16.00,cash
T5,2024-01-03 12:00:00,Cy,,5 Fir Ln,Denver,CO,80014,P2,Pad,Office,5.00,4,0.00,20.00,wallet
,2024-01-03 13:00:00,Bo,b@x.test,2 Elm St,Boston,MA,02134,P3,Mug,Home,8.00,1,0.00,8.00,cash
T6,2024-01-03 14:00:00,Bo,b@x.test,2 Elm St,Boston,MA,02134,,Mug,Home,8.00,1,0.00,8.00,cash
"""


def make_sale(**changes) -> dict:
    """Build a `sales_raw` record with the given overrides. Amounts and times may be strings."""
    return _cast_row(DEFAULT_SALE | changes)


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = [
        (name, COLUMN_TYPES.get(name, pa.string())) for name in TABLE_COLUMNS[table]
    ]
    return pa.Table.from_pylist([_cast_row(row) for row in rows], pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], table: str = "sales_raw"
) -> DataFrame:
    arrow_table = make_arrow_table(table, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_data_folder(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for table in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def to_csv_text(
    rows: Iterable[Mapping], columns: Sequence[str] = SALES_COLUMNS, end: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=end)
    writer.writerow(columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def to_json_lines(
    rows: Iterable[Mapping], columns: Sequence[str] = SALES_COLUMNS
) -> str:
    def serialize(value) -> str:
        if isinstance(value, Decimal):
            return str(value)
        return json.dumps(value.isoformat() if isinstance(value, datetime) else value)

    objects = (
        ", ".join(f'"{name}": {serialize(row.get(name))}' for name in columns)
        for row in rows
    )
    return "".join(f"{{{members}}}\n" for members in objects)


def write_landing_file(folder: Path, name: str, content: str) -> None:
    """Atomically write a file to a landing directory."""
    temp_path = folder.parent / "draft"
    temp_path.write_bytes(content.encode())
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    temp_path.replace(folder / name)


def make_edge_case_sales(rng: random.Random, count: int) -> list[dict]:
    """Generate low-cardinality sales records with frequent ties, conflicts and duplicates."""
    # Cover New York's daylight saving gap, month boundaries and a leap day.
    transaction_times = [
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59",
        "2024-03-01 00:00:00",
    ]
    transaction_times += [
        "2023-12-31 23:45:00",
        "2024-03-10 02:45:00",
        "2024-10-01 00:00:00",
    ]
    transaction_times += ["2024-12-31 12:00:00", None]
    values_by_column = {
        "transaction_id": [None, "", " ", *(f"T{i}" for i in range(40))],
        "transaction_date": transaction_times,
        "customer_name": [
            None,
            "",
            "Ann",
            " ann ",
            "Anne",
            "Zoë",
            "Zoë",
            "ЯНА",
            "яна",
            "🎁",
        ],
        "email": [None, "", "a@x.test", " A@x.test", "b@x.test", "c@x.test"],
        "delivery_address": [None, "", "1 Oak St", '"Mill", 2 Elm\\Rd'],
        "city": [None, "Boston", "Boston", "BOSTON"],
        "state": [None, "MA", "MA", "TX"],
        "zip_code": [None, "02134", "02134", "02134-0001"],
        "product_id": [None, "", "P1", "P2", "P5", "p1", "～", "🎁"],
        "product_name": [None, "Pen", 'Pad, 7"'],
        "category": [None, "", "Office", "office", "Toys, Games"],
        "price": [None, "0.00", "10.00", "10.00", "9.99", "-1.00"],
        "quantity": [None, 0, 1, 1, 3, -2, 2_147_483_647],
        "discount": [None, "0.00", "1.00", "0.99", "-0.01", "-1.00", "55.00"],
        "total_amount": [
            None,
            "0.00",
            "0.10",
            "0.20",
            "-30.00",
            "19.00",
            "9999999999.99",
        ],
        "payment_method": [None, "card", "cash"],
    }
    load_times = ["2024-03-10 02:45:00", "2024-03-10 03:00:00", "2024-07-01 00:00:00"]
    load_times += [
        "2024-09-30 23:59:59.999999",
        "2024-10-01 00:00:00",
        "2024-12-01 00:00:00",
    ]
    records = []
    for _ in range(count):
        new_record = {
            name: rng.choice(values) for name, values in values_by_column.items()
        }
        record = dict(
            rng.choice(records) if records and rng.random() < 0.3 else new_record
        )
        if "filesource" not in record or rng.random() < 0.7:
            record |= {"filesource": rng.choice("abcd") + ".csv"}
            record |= {"inserted_timestamp": rng.choice(load_times)}
        records.append(make_sale(**record))
    return records


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables for a data directory, based on `make_edge_case_sales`."""
    rng = random.Random(seed)
    sales = make_edge_case_sales(rng, 400)
    duplicate_file_metadata = {
        "filesource": "a copy.csv",
        "inserted_timestamp": "2024-12-02 00:00:00",
    }
    sales += [
        record | duplicate_file_metadata
        for record in sales
        if record["filesource"] == "a.csv"
    ]
    return {
        "sales_raw": sales,
        "file_arrivals": _make_edge_case_arrivals(rng, sales),
        "landing_files": _make_edge_case_files(rng),
        **_make_edge_case_mart(rng, sales),
        "landing_tree": _make_edge_case_file_tree(rng),
        "address_entries": [
            row | {"entry_id": entry_id} for entry_id, row in enumerate(sales)
        ]
        * 2,
    }


def _make_edge_case_arrivals(rng: random.Random, sales: Sequence[dict]) -> list[dict]:
    delays = [
        timedelta(seconds=s) for s in (0, 899.999999, 900, -899.5, -900, 7200, 90_000)
    ]
    notifications = [
        {
            "notice_id": notice_id,
            "file_path": rng.choice("abcxyz") + ".csv",
            "arrived_at": rng.choice(sales[:400])["inserted_timestamp"]
            - rng.choice(delays),
            "size_bytes": rng.choice([None, 0, 100]),
        }
        for notice_id in range(40)
    ]
    empty_file = {"notice_id": 99, "file_path": "empty.csv", "size_bytes": 0}
    return [*notifications, *notifications[:5], notifications[0] | empty_file]


def _make_edge_case_files(rng: random.Random) -> list[dict]:
    def make_records() -> list[dict]:
        corruptions = [
            {},
            {},
            {},
            {"quantity": "two"},
            {"quantity": 1.5},
            {"discount": "10%"},
        ]
        corruptions += [
            {"price": 1.005, "transaction_date": "2025-02-30 10:00:00"},
            {"coupon": "A,1"},
        ]
        return [
            record | rng.choice(corruptions) for record in make_edge_case_sales(rng, 25)
        ]

    shuffled_columns = rng.sample(SALES_COLUMNS, len(SALES_COLUMNS))
    contents = {
        "a.csv": to_csv_text(make_records()),
        "plain 100%+é.csv": to_csv_text(make_records(), end="\r\n")
        + "\r\nT9,too few\r\n \r\n"
        + "," * 20,
        "shuffled.csv": to_csv_text(make_records(), shuffled_columns).rstrip("\n"),
        "narrow.csv": to_csv_text(make_records(), SALES_COLUMNS[1:-1]),
        "wide.csv": to_csv_text(
            make_records(), (*SALES_COLUMNS, "never_filled", "coupon")
        ),
        "twice.csv": to_csv_text(make_records()) * 2,
        "header only.csv": "city,city,transaction_id",
        "empty.csv": "",
        "plain.json": "\n"
        + to_json_lines(make_records())
        + '{"transaction_id": "cut off\n[1]\n{} {}\n{}',
        "wide.json": to_json_lines(make_records(), (*shuffled_columns, "coupon")),
        "empty.json": "",
        "upload.csv.tmp": to_csv_text(make_records()),
    }
    return [
        {
            "file_path": name,
            "landed_at": datetime(2025, 1, rng.randint(1, 31)),
            "content": content,
        }
        for name, content in contents.items()
    ]


def _make_edge_case_file_tree(rng: random.Random) -> list[dict]:
    prefixes = [
        "",
        "_late/",
        "state=draft/.",
        "export.csv/[1]/",
        "hour=1/{a,b} 10:00 #%41/_",
    ]
    return [
        file
        | {"file_path": prefix + file["file_path"], "landed_at": datetime(2025, 2, day)}
        for day in (14, 15)
        for file in _make_edge_case_files(rng)
        for prefix in [rng.choice(prefixes[day % 2 :: 2])]
    ]


def _make_edge_case_mart(
    rng: random.Random, sales: Sequence[dict]
) -> dict[str, list[dict]]:
    def sample_foreign_key(prefix: str) -> str | None:
        return rng.choice([None, *(f"{prefix}{i}" for i in range(66))])

    dimension_rows = [
        rng.choice([row for row in sales if row["product_id"] is not None])
        for _ in range(40)
    ]
    dimension_rows += dimension_rows[:20]
    days = [date(2023, 2, 28), date(2023, 3, 10), date(2023, 12, 31)]
    mart = {
        "mart_location": [
            row | {"location_key": f"L{i}"} for i, row in enumerate(dimension_rows)
        ],
        "mart_product": [
            row | {"product_key": f"P{i}"} for i, row in enumerate(dimension_rows)
        ],
        "mart_customer": [
            row
            | {
                "customer_key": f"C{i}",
                "location_key": f"L{i}" if i % 7 else sample_foreign_key("L"),
            }
            for i, row in enumerate(dimension_rows)
        ],
        "mart_date": [
            {"date_key": day, "year": day.year, "month": day.month, "day": day.day}
            for day in days
        ],
        "mart_fact": [
            row
            | {
                "customer_key": sample_foreign_key("C"),
                "product_key": sample_foreign_key("P"),
                "location_key": sample_foreign_key("L"),
            }
            | {"date_key": rng.choice([None, date(2023, 10, 1), *days])}
            for row in make_edge_case_sales(rng, 200)
            if row["transaction_id"] is not None
        ],
    }
    return {name: rows + rows[:2] for name, rows in mart.items()}


def _cast_row(row: Mapping) -> dict:
    parsers = {MONEY: Decimal, TIME: datetime.fromisoformat}
    return {
        name: (
            parsers.get(COLUMN_TYPES.get(name), str)(value)
            if isinstance(value, str)
            else value
        )
        for name, value in row.items()
    }
