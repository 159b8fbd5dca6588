"""SQL expressions that normalize names and addresses for matching."""

from tillhouse.functions.expressions import literal

# Common postal abbreviations and their expansions.
ADDRESS_ABBREVIATIONS = {
    "apt": "apartment",
    "ave": "avenue",
    "blvd": "boulevard",
    "ct": "court",
    "dr": "drive",
    "e": "east",
    "hwy": "highway",
    "ln": "lane",
    "n": "north",
    "pl": "place",
    "rd": "road",
    "s": "south",
    "sq": "square",
    "st": "street",
    "ste": "suite",
    "w": "west",
}

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"
_COMBINING_ACCENTS_AND_APOSTROPHES = r"[\x{0300}-\x{036F}'’]"
_WORD = r"[\p{L}\p{M}\p{N}]+"
_BRACKETED = r"\([^)]*\)?"
_EXTENDED_ZIP = r"^(\d{5})[- ]?\d{4}$"


def normalize_text(text: str) -> str:
    """Return SQL that trims and lowercases `text`."""
    return f"lower(trim({text}))"


def extract_words(text: str) -> str:
    """Return SQL that extracts an array of Unicode alphanumeric words from `text`."""
    return f"regexp_extract_all({text}, {literal(_WORD)}, 0)"


def normalize_address_words(text: str) -> str:
    """Return SQL that splits an address into normalized words.

    Removes parenthesized notes and accents, lowercases the text and expands abbreviations.
    """
    without_notes = f"regexp_replace({text}, {literal(_BRACKETED)}, ' ')"
    normalized = (
        f"regexp_replace(translate(lower({without_notes}), '{_ACCENTED}', '{_UNACCENTED}'),"
        f" {literal(_COMBINING_ACCENTS_AND_APOSTROPHES)}, '')"
    )
    expansions = ", ".join(
        f"'{abbr}', '{word}'" for abbr, word in ADDRESS_ABBREVIATIONS.items()
    )
    return f"transform({extract_words(normalized)}, word -> coalesce(map({expansions})[word], word))"


def strip_zip_extension(zip_code: str) -> str:
    """Return SQL that strips a ZIP+4 extension. Other postal codes are only normalized."""
    return f"regexp_replace({normalize_text(zip_code)}, {literal(_EXTENDED_ZIP)}, '$1')"
