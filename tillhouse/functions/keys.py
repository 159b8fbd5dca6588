"""Deterministic hashes and surrogate keys derived from column values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.expressions import quote_identifier, literal
from tillhouse.functions.formats import regex_fullmatch

_UUID = "-".join(f"[0-9a-f]{{{digits}}}" for digits in (8, 4, 4, 4, 12))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return the 32-byte SHA-256 hash of `columns`, used to avoid shuffling wide records."""
    return F.expr(f"unhex({_digest('record', columns)})")


def surrogate_key(namespace: str, natural_key: Sequence[str]) -> Column:
    """Return a deterministic UUID (version 8) from `namespace` and the `natural_key` values.

    Unlike a random UUID, it is stable across task retries and refreshes, and a fact table's foreign
    keys can be computed without joining the dimensions.
    """
    # Overlaying bytes is several times faster than overlaying text.
    key = f"substr(binary({_digest(namespace, natural_key)}), 1, 36)"
    for position, text in ((9, "-"), (14, "-8"), (19, "-8"), (24, "-")):
        key = f"overlay({key} PLACING binary('{text}') FROM {position})"
    return F.expr(f"string({key})")


def pack_key(key_column: str) -> str:
    """Return SQL that packs `key_column` into bytes that are equal exactly when the strings are.

    A UUID takes 16 bytes instead of 36. Other keys are padded past 16 bytes to avoid collisions.
    """
    key_string = f"string({quote_identifier(key_column)})"
    padded_key = f"concat(binary({key_string}), X'{'00' * 17}')"
    return f"if({regex_fullmatch(key_string, _UUID)}, unhex(replace({key_string}, '-', '')), {padded_key})"


def _digest(namespace: str, columns: Sequence[str]) -> str:
    # Bytes FF and FE never occur in UTF-8, so they are safe as the delimiter and null marker.
    values = (
        f"X'FF', coalesce(binary(string({quote_identifier(name)})), X'FE')"
        for name in columns
    )
    return f"sha2(concat(binary({literal(namespace)}), {', '.join(values)}), 256)"
