"""Customer identity resolution for sales, which have a name and an email but no customer id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.keys import fingerprint
from tillhouse.functions.money import total
from tillhouse.functions.text import normalize_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import match
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.schema import ADDRESS, BUYER
from tillhouse.session import materialize


def get_latest_addresses(silver: DataFrame) -> DataFrame:
    """Return the most recently used complete address for each name and email."""
    latest_expr = f"max(struct(last_seen, {', '.join(ADDRESS)}))"
    return (
        silver.dropna(subset=BUYER + ADDRESS)
        .groupBy(*BUYER, *ADDRESS)
        .agg(*named_exprs(last_seen="max(transaction_date)"))
        .groupBy(*BUYER)
        .agg(*named_exprs(latest=latest_expr, address_count="count(*)"))
        .select(
            *BUYER,
            *(f"latest.{name}" for name in (*ADDRESS, "last_seen")),
            "address_count",
        )
    )


def find_shared_names(silver: DataFrame) -> DataFrame:
    """Find names used with multiple normalized emails, and the highest-spending email for each."""
    return (
        silver.select(
            "customer_name",
            "total_amount",
            *named_exprs(mailbox=normalize_text("email")),
        )
        .filter("customer_name IS NOT NULL AND mailbox <> ''")
        .groupBy("customer_name", "mailbox")
        .agg(*named_exprs(spent=total("total_amount")))
        .groupBy("customer_name")
        .agg(
            *named_exprs(
                mailbox_count="count(*)",
                total_spent="sum(spent)",
                main_mailbox="min(struct(-spent, mailbox)).mailbox",
                main_spent="max(spent)",
            )
        )
        .filter("mailbox_count > 1")
    )


def find_similar_names(silver: DataFrame) -> DataFrame:
    """Find pairs of names at the same complete address that differ only by case, spacing or a typo."""
    pairs = find_similar_pairs(
        silver, ADDRESS, "customer_name", compared=normalize_text("customer_name")
    )
    return pairs.withColumnsRenamed({"a": "name_a", "b": "name_b"})


def resolve_identities(silver: DataFrame) -> DataFrame:
    """Group the identities (raw name and email) that belong to the same customer.

    Identities are linked transitively by the same normalized email, or by the same name at the same
    complete address. Each group is represented by its smallest (email, name) pair.
    """
    has_address = " AND ".join(f"{name} IS NOT NULL" for name in ADDRESS)
    identity_addresses = materialize(
        silver.filter("trim(customer_name) <> '' AND trim(email) <> ''")
        .groupBy(*BUYER, *ADDRESS)
        .agg(*named_exprs(spent=total("total_amount")))
        .select(
            "*",
            *named_exprs(
                name=normalize_text("customer_name"), mailbox=normalize_text("email")
            ),
        )
        .select(
            *BUYER,
            "spent",
            "mailbox",
            F.when(F.expr(has_address), fingerprint(["name", *ADDRESS])).alias(
                "resident"
            ),
        ),
        "sightings",
    )
    # Emails are the graph nodes. Link each resident's emails to the smallest one instead of pairwise.
    resident_emails = identity_addresses.filter("resident IS NOT NULL").selectExpr(
        "resident", "mailbox AS a"
    )
    min_emails = (
        resident_emails.groupBy("resident")
        .agg(*named_exprs(b="min(a)", last="max(a)"))
        .filter("b <> last")
    )
    components = connected_components(match(resident_emails, min_emails, ["resident"]))

    identities = materialize(
        identity_addresses.groupBy(*BUYER, "mailbox")
        .agg(*named_exprs(spent="sum(spent)"))
        .join(components.withColumnRenamed("node", "mailbox"), "mailbox", "left")
        .select(
            *BUYER, "spent", *named_exprs(component="coalesce(component, mailbox)")
        ),
        "identities",
    )
    groups = identities.groupBy("component").agg(
        *named_exprs(
            first="min(struct(email, customer_name))",
            size="count(*)",
            together="sum(spent)",
        )
    )
    return match(identities, groups, ["component"]).select(
        *BUYER,
        *named_exprs(
            group_name="first.customer_name",
            group_email="first.email",
            group_size="size",
            group_spent="together",
        ),
    )
