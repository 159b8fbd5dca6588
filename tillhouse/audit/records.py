"""Record-level audits: conflicting values, late-arriving data, volume anomalies and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.expressions import quote_identifier, literal, named_exprs
from tillhouse.functions.money import total
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.joins import match
from tillhouse.operators.profiling import unpivot_columns
from tillhouse.schema import ADDRESS, BUYER, RESCUED, SALES_COLUMNS
from tillhouse.session import materialize
from tillhouse.sources.records import get_source_schema, source_name

# Maps each inferable data type to its output column in `value_counts`.
VALUE_COLUMNS = {
    "bigint": "integer_value",
    "double": "double_value",
    "timestamp_ntz": "timestamp_value",
    "string": "text_value",
}

# Attributes that should be identical across all line items of a transaction.
ORDER_ATTRIBUTES = {
    "date_values": ("transaction_date",),
    "customer_values": BUYER,
    "address_values": ADDRESS,
    "payment_values": ("payment_method",),
}

BASELINE_WEEKS = 5


def find_conflicting_transactions(silver: DataFrame) -> DataFrame:
    """Find transactions with conflicting line items and count each attribute's distinct values.

    Conflicts are rare, so they are first detected with one hash per line item. Distinct counts are
    then computed only for the affected transactions.
    """
    columns = [
        name for column_group in ORDER_ATTRIBUTES.values() for name in column_group
    ]
    line_hash = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    conflicting_ids = materialize(
        silver.groupBy("transaction_id")
        .agg(*named_exprs(disagrees=f"min({line_hash}) <> max({line_hash})"))
        .filter("disagrees"),
        "conflicts",
    )
    distinct_counts = {
        name: f"count(DISTINCT struct({', '.join(column_group)}))"
        for name, column_group in ORDER_ATTRIBUTES.items()
    }
    variants = silver.groupBy("transaction_id", *columns).agg(
        *named_exprs(lines="count(*)")
    )
    return (
        match(variants, conflicting_ids, ["transaction_id"], "left_semi")
        .groupBy("transaction_id")
        .agg(*named_exprs(row_count="sum(lines)", **distinct_counts))
    )


def profile_load_delay(silver: DataFrame) -> DataFrame:
    """Compute row count, revenue and cumulative share of rows by days from sale to load."""
    # These unpartitioned windows process one row per `days_late` value, regardless of silver's size.
    cumulative_share_expr = (
        "sum(row_count) OVER (ORDER BY days_late) / sum(row_count) OVER ()"
    )
    return (
        silver.filter("transaction_date IS NOT NULL")
        .groupBy(
            named_exprs(
                days_late="datediff(date(inserted_timestamp), date(transaction_date))"
            )
        )
        .agg(*named_exprs(row_count="count(*)", revenue=total("total_amount")))
        .select("*", *named_exprs(loaded_share=cumulative_share_expr))
    )


def detect_volume_anomalies(silver: DataFrame) -> DataFrame:
    """Compare daily transaction counts with the same weekday's median over the previous five weeks."""
    daily_counts = (
        silver.filter("transaction_date IS NOT NULL")
        .groupBy(named_exprs(sale_date="date(transaction_date)"))
        .agg(*named_exprs(transactions="count(DISTINCT transaction_id)"))
    )
    prior_counts_expr = (
        "collect_list(transactions) OVER (PARTITION BY weekday(sale_date) ORDER BY sale_date"
        f" ROWS BETWEEN {BASELINE_WEEKS} PRECEDING AND 1 PRECEDING)"
    )
    baseline_expr = f"if(size(earlier) = {BASELINE_WEEKS}, sort_array(earlier)[{BASELINE_WEEKS // 2}], NULL)"
    status_expr = """CASE
        WHEN usual IS NULL THEN 'unknown'
        WHEN 2 * transactions < usual THEN 'low'
        WHEN transactions > 2 * usual THEN 'high'
        ELSE 'normal'
    END"""
    return (
        fill_missing_days(daily_counts, "sale_date")
        .fillna(0, "transactions")
        .select("*", *named_exprs(earlier=prior_counts_expr))
        .select("sale_date", "transactions", *named_exprs(usual=baseline_expr))
        .select("*", *named_exprs(status=status_expr))
    )


def profile_column_usage(bronze: DataFrame, schema: StructType) -> DataFrame:
    """Count populated rows, files and distinct values for each source column in the bronze `schema`.

    Includes rescued columns that could not be added to the table. Values rescued because of a type
    mismatch are not counted.
    """
    source_schema = get_source_schema(schema)
    unpivoted = unpivot_columns(
        bronze,
        {field.name: source_name(field) for field in source_schema},
        ["filesource"],
    )
    if RESCUED.name in schema.names:
        non_string_columns = [
            source_name(field)
            for field in source_schema
            if field.dataType != StringType()
        ]
        explode_expr = f"explode({RESCUED.name}) AS (column_name, value)"
        rescued = bronze.selectExpr(explode_expr, "1 AS weight", "filesource")
        unpivoted = unpivoted.unionByName(
            rescued.filter(~rescued.column_name.isin(non_string_columns))
        )
    return (
        unpivoted.filter("value IS NOT NULL OR weight = 0")
        .groupBy("column_name")
        .agg(
            *named_exprs(
                is_added=f"column_name NOT IN ({', '.join(map(literal, SALES_COLUMNS))})",
                filled_rows="sum(weight)",
                filled_files="count(DISTINCT filesource)",
                distinct_values="count(DISTINCT value)",
            )
        )
    )


def value_counts(bronze: DataFrame, schema: StructType) -> DataFrame:
    """Count records per column and value in a bronze table with inferred types.

    Each value appears in the `VALUE_COLUMNS` column for its type. Rescued values are treated as strings.
    """

    def value_struct_sql(name_expr: str, value_expr: str, data_type: str) -> str:
        value_fields = (
            f"CAST({value_expr if target_type == data_type else 'NULL'} AS {target_type}) AS {column}"
            for target_type, column in VALUE_COLUMNS.items()
        )
        return f"struct({name_expr} AS column_name, {', '.join(value_fields)})"

    column_specs = [
        (
            literal(source_name(field)),
            quote_identifier(field.name),
            field.dataType.simpleString(),
        )
        for field in get_source_schema(schema)
    ]
    column_structs = ", ".join(value_struct_sql(*spec) for spec in column_specs)
    rescued_struct = value_struct_sql("entry.key", "entry.value", "string")
    rescued_array = f"transform(map_entries({RESCUED.name}), entry -> {rescued_struct})"
    decode_args = "".join(
        f", {name_expr}, '{data_type}'" for name_expr, _, data_type in column_specs
    )
    return (
        bronze.selectExpr(
            f"inline(concat(array({column_structs}), coalesce({rescued_array}, array())))"
        )
        .dropna("all", subset=list(VALUE_COLUMNS.values()))
        .groupBy("column_name", *VALUE_COLUMNS.values())
        .count()
        .selectExpr(
            "column_name",
            f"decode(column_name, NULL, NULL{decode_args}, 'string') AS stored_type",
            *VALUE_COLUMNS.values(),
            "count AS record_count",
        )
    )
