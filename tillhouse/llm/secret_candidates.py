"""Pattern matching, feature extraction and heuristic labelling for candidate secrets."""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REDACTED = "[REDACTED]"

SHORTEST_WORD, LONGEST_WORD = 3, 8
CONTEXT_CHARS = 32

# Publicly documented access token formats.
_PROVIDER_TOKEN_PATTERNS = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16,}",
    r"(?:gh[oprsu]|github_pat|hf|npm)_\w{30,}",
    r"(?:glpat|sk|xox[abprs])-[\w-]{20,}",
    r"[rs]k_(?:live|test)_\w{16,}",
    r"AIza[\w-]{35,}",
    r"eyJ[\w-]{8,512}\.[\w-]{8,}\.[\w-]{8,}",
)
_CREDENTIAL = (
    r"passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|private|secret)[_-]?key"
)
_ARMOUR = "[A-Z ]{0,16}PRIVATE KEY-----"
_BASE64 = "[A-Za-z0-9+/=]"

# The first capture group is the candidate. When matches overlap, the earlier kind takes precedence.
PATTERNS_BY_KIND = {
    "private_key": (
        rf"(-----BEGIN {_ARMOUR}(?:\s+{_BASE64}{{16,}})*"
        rf"(?:(?:\s+{_BASE64}+)?\s+-----END {_ARMOUR})?)"
    ),
    "issued_token": rf"\b({'|'.join(_PROVIDER_TOKEN_PATTERNS)})",
    "url_password": r"://[^\s:/@]+:([^\s/@]{3,})@",
    "assigned_value": (
        rf"(?i)(?:(?:{_CREDENTIAL})[\"']?[ \t]*(?::=|=>|[:=])[ \t]*[\"']?|\bbearer )"
        r"([^\s\"',;]{5,}[^\s\"',;.])"
    ),
    "long_run": r"([A-Za-z0-9+/_-]{16,}={0,2})",
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS_BY_KIND.items()
}

_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|changeme|redacted|your[_-]|x{6}|\*{6}|^[<${]"
)
_PROSE = re.compile(r"(?:[A-Z]?[a-z]{2,}(?![a-z])|[+/_-])+|[A-Z+/_-]+|[\d+/_-]+")
_UUID = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_CHECKSUM = re.compile(
    r"(?i)\b(?:commit|revision|sha-?\d*|md5|checksum|digest|hash|etag)\W*$"
)
_WORDS_BEFORE = (
    re.compile(f"(?i){_CREDENTIAL}|bearer|://"),
    _CHECKSUM,
    re.compile(r"[:=]\W*$"),
)
_WORDS_AFTER = (re.compile(r"^[\"'@]"), re.compile(r"(?i)example|sample|dummy|fake"))
_PATH_WORDS = (
    re.compile(r"(?i)test|example|sample|fixture|mock|docs?\b|readme"),
    re.compile(r"(?i)conf|settings|secret|credential|deploy|\.(?:env|ini|pem|ya?ml)\b"),
)
_CHARACTER_CLASS = bytes(
    ord(
        "a"
        if char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else "-"
    )
    for char in (bytes([byte]) for byte in range(256))
)


class Candidate(NamedTuple):
    """A possible secret at zero-based code point range [`start`, `end`), with its context."""

    start: int
    end: int
    kind: str
    value: str
    before: str
    after: str

    def obvious_label(self) -> tuple[int | None, str | None]:
        """Return a heuristic label (1 = secret, 0 = not) and reason, or Nones if ambiguous."""
        if self.kind != "private_key" and _PLACEHOLDER.search(self.value):
            return 0, "placeholder"
        if self.kind == "long_run":
            if _PROSE.fullmatch(self.value):
                return 0, "number" if self.value[-1].isdigit() else "words"
            if _UUID.fullmatch(self.value) or _CHECKSUM.search(self.before):
                return 0, "checksum"
        elif self.kind != "assigned_value" or re.search(
            r"\d[A-Za-z]|[A-Za-z]\d", self.value
        ):
            return 1, self.value[:2] if self.kind == "issued_token" else self.kind
        return None, None


class Dictionary:
    """Vocabulary of common lowercase words, used to compute candidate features."""

    def __init__(self, words: Iterable[str]):
        self._words = frozenset(words)
        self._pairs = frozenset(
            bigram for word in self._words for bigram in pairwise(word)
        )

    def features(self, candidate: Candidate, path: str) -> list[float]:
        """Extract length, character transition, dictionary coverage, path and context features."""
        value = candidate.value
        char_classes = value.encode().translate(_CHARACTER_CLASS)
        repeated_classes = bytes(
            left for left, right in pairwise(char_classes) if left == right
        )
        return [
            math.log(len(value)),
            1 - len(repeated_classes) / (len(char_classes) - 1),
            *(
                repeated_classes.count(char_class) / (len(char_classes) - 1)
                for char_class in b"aA0-"
            ),
            sum(map(self._pairs.__contains__, pairwise(value.lower())))
            / (len(value) - 1),
            self.coverage(value),
            *(
                float(bool(pattern.search(text)))
                for text, patterns in (
                    (value, [_PLACEHOLDER, _COMPILED_PATTERNS["issued_token"]]),
                    (path, _PATH_WORDS),
                    (candidate.before, _WORDS_BEFORE),
                    (candidate.after, _WORDS_AFTER),
                )
                for pattern in patterns
            ),
        ]

    def coverage(self, value: str) -> float:
        """Return the fraction of `value` covered by known words, using greedy longest match."""
        value, pos, covered = value.lower(), 0, 0
        while pos < len(value):
            lengths = range(min(LONGEST_WORD, len(value) - pos), SHORTEST_WORD - 1, -1)
            match_length = next(
                (n for n in lengths if value[pos : pos + n] in self._words), 0
            )
            pos, covered = pos + (match_length or 1), covered + match_length
        return covered / len(value)


def iter_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield the row index, text and non-overlapping candidates of each matching text."""
    # Prefilter with Arrow: its regex engine is much faster than Python's but returns no spans.
    match_mask = np.column_stack(
        [
            pc.match_substring_regex(texts, pattern)
            for pattern in PATTERNS_BY_KIND.values()
        ]
    )
    for row in np.flatnonzero(match_mask.any(axis=1)):
        text, candidates = texts[row].as_py(), []
        covered = bytearray(len(text))
        for (kind, pattern), has_match in zip(
            _COMPILED_PATTERNS.items(), match_mask[row]
        ):
            for start, end in (
                match.span(1) for match in pattern.finditer(text if has_match else "")
            ):
                if 1 not in covered[start:end] and text[start:end] != REDACTED:
                    covered[start:end] = b"\1" * (end - start)
                    before = text[max(start - CONTEXT_CHARS, 0) : start]
                    after = text[end : end + CONTEXT_CHARS]
                    candidates.append(
                        Candidate(start, end, kind, text[start:end], before, after)
                    )
        yield row, text, sorted(candidates)
