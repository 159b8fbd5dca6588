"""Test data and helpers. All texts here, well-formed or malformed, are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "word",
    "Two  Words",
    "it's they'LL we'd've 'quoted' x's.'t",
    "a  b \n c\n\n\nd \n",
    "wide\xa0 space\u3000 and\u2028\nmore\u0085 of\u1680 it\x1c .",
    "ΟΔΟΣ İstanbul STRAẞE e\u0301 \u0301x 中文没有空格的句子 🎁👩\u200d👩\u200d👧",
    "before  <|endoftext|>after\n <|startoftext|><|endoftext|>. <|ENDOFTEXT|>",
    "nul\x00byte a\x00 a\x00\x00 1234567890 3.14",
    "same line\nsame line\n \n \nsame line\r\n#*$%&|<>",
    "abcdefgh12345678 12345678abcdefgh abcdefghijklmno abcdefghijklmnop abcdefghijklmnopq",
    "la " * 70,
    "x" * 20_000,
]


def make_random_text(
    rng: random.Random, num_words: int, alphabet: str = "etaoinshrdlu"
) -> str:
    """Generate sentences of random words."""

    def make_word(position: int) -> str:
        word = "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
        separator = rng.choice([". ", ".\n"]) if position % 12 == 11 else " "
        return (word.capitalize() if position % 12 == 0 else word) + separator

    return "".join(map(make_word, range(num_words))).strip()


def make_edge_case_and_long_texts() -> list[str | None]:
    """Return the edge-case texts plus one text several times a task's slice size."""
    return [*EDGE_CASE_TEXTS, make_random_text(random.Random(0), 100_000, "etao")]


def make_rows_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of texts with sequential `doc_id` values starting at 0."""
    return make_rows_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's, plus one that needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def read_sample_column(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )


@cache
def library(name: str) -> Tokenizer:
    """Load a reference tokenizer from `TOKENIZER_DIR` using the tokenizers library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids
