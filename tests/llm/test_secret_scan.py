"""Tests for secret scanning. All credentials here are randomly generated and not valid anywhere."""

import random
import string

import pytest

from tests.comparison import assert_rows, assert_tables_equal
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_and_long_texts,
    make_random_text,
    make_rows_df,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.secret_candidates import REDACTED, Dictionary
from tillhouse.llm.secret_scan import (
    build_dictionary,
    find_candidates,
    fit_secret_model,
    redact_secrets,
)

HEX = string.hexdigits[:16]
ALPHANUMERIC = string.ascii_letters + string.digits


def make_snippet(rng: random.Random) -> tuple[str, str, bool]:
    """Return a random (context template, value, is_secret) tuple."""

    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    pem_suffix = "RSA PRIVATE KEY-----"
    pem_body = random_string(ALPHANUMERIC, 64)
    return rng.choice(
        [
            ('token = "{}"', random_string(HEX, 40), True),
            ("password={}", random_string(HEX, 18), True),
            ("{}", "AKIA" + random_string(string.ascii_uppercase + "234567", 16), True),
            ("{}", "ghp_" + random_string(ALPHANUMERIC, 36), True),
            ("postgres://app:{}@db.test/shop", random_string(ALPHANUMERIC, 12), True),
            (
                "{}",
                f"-----BEGIN {pem_suffix}\n{pem_body}\nAB==\n-----END {pem_suffix}",
                True,
            ),
            ("commit {}", random_string(HEX, 40), False),
            ("api_key: {}", "your-key-goes-here", False),
            ("{}", make_random_text(rng, 8).lower().replace(" ", ""), False),
            ("{}", random_string(string.digits, 16), False),
        ]
    )


def make_redaction_cases(seed: int, count: int) -> tuple[list[str], list[str]]:
    """Return texts containing one snippet each, and their expected output after redaction."""
    rng, texts, expected = random.Random(seed), [], []
    for _ in range(count):
        context, value, is_secret = make_snippet(rng)
        template = (
            f"é🎁 {make_random_text(rng, 20)} {context} {make_random_text(rng, 20)}"
        )
        texts.append(template.format(value))
        expected.append(template.format(REDACTED if is_secret else value))
    return texts, expected


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(make_documents_df(spark, make_redaction_cases(1, 400)[0]))


def test_redacts_unseen_secrets_without_false_positives(spark, model):
    texts, expected = make_redaction_cases(2, 400)
    rows = (
        redact_secrets(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == expected
    for row, text in zip(rows, texts):
        assert row.n_candidates >= 1
        for secret in row.secrets:
            assert text[: secret.start] + REDACTED + text[secret.end :] == row.text


def test_long_text_redaction_is_complete_and_idempotent(spark, model):
    texts, expected = make_redaction_cases(2, 400)
    redacted_df = redact_secrets(
        make_documents_df(spark, ["\n".join(texts * 5)]), model
    )
    assert redacted_df.first().text == "\n".join(expected * 5)
    assert redact_secrets(redacted_df, model).first().secrets == []


def test_edge_case_rows_pass_through_unchanged(spark, model):
    rows = [(None, text) for text in make_edge_case_and_long_texts()] * 2
    docs = with_conflicting_columns(
        make_rows_df(spark, rows), "row", "scan", "found", "secrets"
    )
    docs = docs.selectExpr("*", "string(NULL) AS path")
    for secret_model in (model, fit_secret_model(docs, path="path", trees=5)):
        redacted_df = redact_secrets(docs, secret_model, path="path")
        assert_tables_equal(
            redacted_df.drop("n_candidates", "secrets"), docs.drop("secrets")
        )


def test_forest_learns_safe_path_from_labels(spark):
    rng = random.Random(3)
    texts = [f"secret={''.join(rng.choices(HEX, k=32))}" for _ in range(200)]
    docs = make_documents_df(spark, texts).selectExpr(
        "*", "if(doc_id % 2 = 0, 'tests/fixture.py', 'deploy/prod.env') AS path"
    )
    train_df = docs.filter("doc_id < 100")
    labels = find_candidates(train_df, Dictionary([])).selectExpr(
        "doc_id", "start", "doc_id % 2 AS label"
    )
    model = fit_secret_model(train_df, labels, path="path")
    redacted_df = redact_secrets(docs.filter("doc_id >= 100"), model, path="path")
    assert_rows(
        redacted_df.selectExpr("doc_id % 2", "size(secrets)").distinct(), (0, 0), (1, 1)
    )


def test_dictionary_contains_most_frequent_words(spark):
    docs = make_documents_df(
        spark, ["Horse, horse. BATTERY staple", "battery horse of", None]
    )
    assert build_dictionary(docs, size=2).coverage("HorseBatteryStaple00") == 0.6


def test_redacts_only_credentials_in_sample_data(spark, sample_data):
    redacted_df = queries.secret_findings(spark, sample_data).select("doc_id", "text")
    secret_pattern = (
        r"""(?<=token = ")[0-9a-f]{40}|(?<=password=)[0-9a-f]+|AKIA[A-Z0-9]{16}"""
    )
    expected_df = spark.read.parquet(f"{sample_data}/documents.parquet").selectExpr(
        "doc_id", f"regexp_replace(text, '{secret_pattern}', '{REDACTED}') AS text"
    )
    assert_tables_equal(redacted_df, expected_df)
