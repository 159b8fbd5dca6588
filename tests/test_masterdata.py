"""Tests for customer and location entity resolution. All names and addresses are synthetic."""

from tests.builders import make_df, make_sale
from tests.comparison import assert_rows, to_row_multiset, run_sql
from tillhouse.masterdata.customers import resolve_identities
from tillhouse.masterdata.locations import (
    resolve_address_entries,
    canonicalize_locations,
)
from tillhouse.masterdata.queries import location_fuzzy_merge
from tillhouse.schema import ADDRESS

BASE_ADDRESS = ("12 Café Street, Apt 4", "Boston", "MA", "02134")
EQUIVALENT_ADDRESSES = [
    ("12 CAFE ST. apartment 4", "BOSTON", "ma", "02134"),
    (
        " 12 Café Street, Apt 4 (ring twice, " + "then wait " * 400 + ")",
        "Boston",
        "MA",
        "02134",
    ),
    ("12 Café Street, Apt 4", "Boston", "MA", "02134-0001"),
    ("12 Caffe Street, Apt 4", "Boston", "MA", "02134"),
    ("12 Café Street, Apt 4", "Botson", "MA", "02134"),
]
DIFFERENT_ADDRESSES = [
    ("13 Café Street, Apt 4", "Boston", "MA", "02134"),
    ("12 Café Street, Apt 5", "Boston", "MA", "02134"),
    ("12 Café Street", "Boston", "MA", "02134"),
    ("12 Café Road, Apt 4", "Boston", "MA", "02134"),
    ("12 Café Street, Apt 4", "Boston", "MA", "02135"),
    ("1 N Main St, Apt A", "Boston", "MA", "02134"),
    ("1 S Main St, Apt A", "Boston", "MA", "02134"),
    ("1 N Main St, Apt B", "Boston", "MA", "02134"),
    (None, "Boston", "MA", "02134"),
    (None, "BOSTON", "MA", "02134"),
    ("", "Boston", "MA", "02134"),
    (None, None, None, None),
]


def test_merges_only_equivalent_addresses_into_most_frequent_variant(spark):
    addresses = [
        BASE_ADDRESS,
        BASE_ADDRESS,
        *EQUIVALENT_ADDRESSES,
        *DIFFERENT_ADDRESSES,
    ]
    merged_df = canonicalize_locations(
        make_df(spark, [make_sale(**dict(zip(ADDRESS, a))) for a in addresses])
    )
    assert_rows(
        merged_df.select(*ADDRESS, *(f"merged_{name}" for name in ADDRESS)),
        *(address + BASE_ADDRESS for address in (BASE_ADDRESS, *EQUIVALENT_ADDRESSES)),
        *(address + address for address in DIFFERENT_ADDRESSES),
    )


def test_fuzzy_merge_matches_known_address_variants_in_sample_data(spark, sample_data):
    expected = run_sql(
        r"""SELECT count(DISTINCT (delivery_address, city, state, zip_code)), count(*)
        FROM sales_raw WHERE transaction_id || product_id || delivery_address IS NOT NULL
        GROUP BY regexp_replace(delivery_address, ' \(.*', ''), lower(city), state, zip_code[:5]""",
        sample_data,
    )
    merged_df = location_fuzzy_merge(spark, sample_data).filter(
        "delivery_address IS NOT NULL"
    )
    locations_df = merged_df.groupBy("merged_location_key", "spellings").sum(
        "row_count"
    )
    assert to_row_multiset(locations_df.drop("merged_location_key")) == to_row_multiset(
        expected
    )


def test_resolves_identities_transitively_by_email_and_address(spark):
    customers = [
        ("Ann Lee", "b@x.test", "1 Oak St"),
        ("Ann Ray", " B@x.test", "2 Elm St"),
        ("ANN RAY", "c@x.test", "2 Elm St"),
        ("Ann Lee", "d@x.test", "3 Fir St"),
        ("Bo", "e@x.test", None),
        ("Bo", "f@x.test", None),
        ("Cy", " ", "1 Oak St"),
    ]
    sales = [
        make_sale(customer_name=n, email=e, delivery_address=a) for n, e, a in customers
    ]
    assert_rows(
        resolve_identities(make_df(spark, sales)),
        *(
            (name, email, "Ann Ray", " B@x.test", 3, 30)
            for name, email, _ in customers[:3]
        ),
        *((name, email, name, email, 1, 10) for name, email, _ in customers[3:6]),
    )


def test_resolves_each_address_entry_to_one_canonical_location(spark):
    raw_addresses = [
        BASE_ADDRESS,
        BASE_ADDRESS,
        *EQUIVALENT_ADDRESSES,
        DIFFERENT_ADDRESSES[0],
        (None,) * 4,
    ]
    entries = [
        {"entry_id": n, **dict(zip(ADDRESS, address))}
        for n, address in enumerate(raw_addresses)
    ]
    resolved_df = resolve_address_entries(
        make_df(spark, entries * 2, "address_entries")
    )
    expected = [BASE_ADDRESS] * (2 + len(EQUIVALENT_ADDRESSES)) + raw_addresses[-2:]
    assert_rows(
        resolved_df.select("entry_id", *(f"merged_{name}" for name in ADDRESS)),
        *((entry_id, *address) for entry_id, address in enumerate(expected)),
    )
