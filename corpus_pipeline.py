"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes a SparkSession, the previous stage's output, and the data directory, from
which it reads only `labels`. Models are fitted on each stage's own input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.packing import pack_by_retrieval
from tillhouse.llm.quality_classifier import fit_discriminant, score_quality
from tillhouse.llm.quality_rules import fit_rules, classify_texts
from tillhouse.llm.secret_scan import fit_secret_model, redact_secrets
from tillhouse.llm.statistics import materialize_statistics, with_statistics
from tillhouse.session import materialize_result, releasing_shuffles
from tillhouse.sources.datasets import read_dataset


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_discriminant(
        materialize_statistics(docs), read_dataset(spark, sf_dir, "labels")
    )
    scored_df = score_quality(
        with_statistics(_select_with_row_struct(docs, "text")), model
    )
    return scored_df.filter("predicted = 1").select("row.*")


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are too short, too repetitive or anomalous."""
    model = fit_rules(
        materialize_statistics(docs), read_dataset(spark, sf_dir, "labels")
    )
    return (
        classify_texts(_select_with_row_struct(docs, "text"), model)
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from `text` and recompute `n_chars` for the affected documents."""
    model = fit_secret_model(docs, path="source")
    redacted_df = redact_secrets(
        _select_with_row_struct(docs, "text", "source"), model, path="source"
    )
    n_chars = F.expr("if(size(secrets) > 0, length(text), row.n_chars)")
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack related ones into sequences of 1,024 tokens."""
    return pack_by_retrieval(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_within_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Each stage's output is materialized as Parquet and deleted once the next one is written, so
    scratch space never holds more than two stage outputs.
    """

    def materialize_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_dataset(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark,
            lambda: stage(spark, materialize_stages(num_stages - 1), sf_dir),
            name,
        )

    with releasing_shuffles(spark):
        return materialize_stages(len(STAGES))


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and nest the full record in `row` to avoid clashes with operator outputs."""
    return docs.select(F.struct("*").alias("row"), *columns)
