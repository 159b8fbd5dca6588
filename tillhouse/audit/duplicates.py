"""Detection of duplicate records and files."""

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.keys import fingerprint
from tillhouse.functions.money import total
from tillhouse.operators.joins import match
from tillhouse.schema import SALES_COLUMNS
from tillhouse.session import materialize


def summarize_duplicates_by_cause(silver: DataFrame) -> DataFrame:
    """Count duplicate rows and sum their revenue by sale date and cause.

    One row from each record's earliest load is treated as the original. Counts are aggregated per
    load, then per file, then per record, which avoids ranking or collecting the duplicates.
    """
    record_keys = ["record", "sale_date", "total_amount"]
    causes_expr = """stack(3,
        'same_load', original.in_first_load - 1,
        'file_reloaded', original.in_file - original.in_first_load,
        'other_file', copies - original.in_file
    ) AS (cause, surplus)"""
    return (
        silver.withColumn("record", fingerprint(SALES_COLUMNS))
        .select("*", *named_exprs(sale_date="date(transaction_date)"))
        .groupBy(*record_keys, "filesource", "inserted_timestamp")
        .agg(*named_exprs(in_load="count(*)"))
        .groupBy(*record_keys, "filesource")
        .agg(
            *named_exprs(
                first_load="min(inserted_timestamp)",
                in_first_load="min_by(in_load, inserted_timestamp)",
                in_file="sum(in_load)",
            )
        )
        .groupBy(record_keys)
        .agg(
            *named_exprs(
                copies="sum(in_file)",
                original="min(struct(first_load, filesource, in_file, in_first_load))",
            )
        )
        .filter("copies > 1")
        .selectExpr("sale_date", "total_amount", causes_expr)
        .filter("surplus > 0")
        .groupBy("sale_date", "cause")
        .agg(
            *named_exprs(
                surplus_rows="sum(surplus)",
                surplus_revenue=total("surplus * total_amount"),
            )
        )
    )


def find_duplicate_files(bronze: DataFrame) -> DataFrame:
    """Find files with the same set of records as a previously loaded file.

    Files are compared by distinct record count and a checksum: the XOR of 240 bits of each distinct
    record's SHA-256 digest. XOR is order-independent, so a file's records never need to be
    collected in one partition.
    """
    checksum_words = ", ".join(
        f"bit_xor(bigint(conv(substr(hex(record), {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    content_keys = ["content", "distinct_records"]
    file_checksums = materialize(
        bronze.groupBy("filesource", fingerprint(SALES_COLUMNS).alias("record"))
        .agg(*named_exprs(loaded="min(inserted_timestamp)"))
        .groupBy("filesource")
        .agg(
            *named_exprs(
                content=f"array({checksum_words})",
                distinct_records="count(*)",
                loaded="min(loaded)",
            )
        ),
        "file-contents",
    )
    original_files = (
        file_checksums.groupBy(content_keys)
        .agg(
            *named_exprs(
                original_file="min(struct(loaded, filesource)).filesource",
                files="count(*)",
            )
        )
        .filter("files > 1")
    )
    return (
        match(file_checksums, original_files, content_keys)
        .filter("filesource <> original_file")
        .select("filesource", "original_file", "distinct_records")
    )
