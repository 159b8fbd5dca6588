"""Schema inference and header drift detection for landing files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.expressions import literal, named_exprs
from tillhouse.functions.formats import (
    json_names,
    json_values,
    regex_fullmatch,
    typed_losslessly,
)
from tillhouse.schema import SALES_COLUMNS
from tillhouse.session import materialize
from tillhouse.sources.landing import list_files, read_lines
from tillhouse.sources.lines import FORMATS, has_format
from tillhouse.sources.records import (
    IS_HEADER,
    MAX_COLUMNS,
    split_lines,
    resolve_column_conflicts,
)
from tillhouse.sources.warehouse import Warehouse

INFERRED_COLUMNS = "inferred_columns"

# Candidate storage types, narrowest first.
STORED_TYPES = {
    data_type.simpleString(): data_type
    for data_type in (LongType(), DoubleType(), TimestampNTZType(), StringType())
}

# Values with leading zeros, such as zip codes, are treated as strings rather than numbers.
_INTEGER_PATTERN = r"0|-?[1-9]\d*"
_DECIMAL_PATTERN = r"-?(0|[1-9]\d*)\.\d+"


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return inferred types and value statistics, one row per CSV column name or JSON key.

    `inferred_type` is based on value format. `stored_type` is the narrowest lossless type, so a
    20-digit number is stored as a string. `file_count` counts CSV headers, and `fewest_names` is
    the minimum column count among lines containing the column.
    """
    names_sql = f"""CASE
        WHEN is_json THEN {json_names("members")}
        WHEN {IS_HEADER} THEN array_distinct(header)
        ELSE header
    END"""
    values_sql = f"if(is_json, {json_values('members', 'names')}, if({IS_HEADER}, array(), fields))"
    inferred_type_sql = """CASE
        WHEN value_count = 0 THEN 'string'
        WHEN integer_values = value_count THEN 'integer'
        WHEN integer_values + decimal_values = value_count THEN 'double'
        WHEN timestamp_values = value_count THEN 'timestamp'
        ELSE 'string'
    END"""
    cast_counts = {
        name: f"count({typed_losslessly('value', data_type, 'is_json')})"
        for name, data_type in STORED_TYPES.items()
    }
    when_clauses = " ".join(
        f"WHEN {count} THEN '{name}'" for name, count in cast_counts.items()
    )
    aggregations = {
        "file_count": f"count_if({IS_HEADER})",
        "value_count": "count(value)",
        "integer_values": f"count_if({regex_fullmatch('value', _INTEGER_PATTERN)})",
        "decimal_values": f"count_if({regex_fullmatch('value', _DECIMAL_PATTERN)})",
        "timestamp_values": cast_counts["timestamp_ntz"],
        "stored_type": f"CASE count(value) WHEN 0 THEN 'string' {when_clauses} END",
        "fewest_names": "min(width)",
    }
    explode_fields_sql = f"inline(arrays_zip(names, {values_sql})) AS (name, value)"
    return (
        split_lines(lines)
        .selectExpr("*", f"{names_sql} AS names")
        .selectExpr(
            "line_number", "is_json", "size(names) AS width", explode_fields_sql
        )
        .filter("name IS NOT NULL")
        .withColumn("value", F.expr("if(is_json OR value <> '', value, NULL)"))
        .groupBy("name")
        .agg(*named_exprs(**aggregations))
        .selectExpr(
            "name AS column_name",
            f"{inferred_type_sql} AS inferred_type",
            *aggregations,
        )
    )


def store_inferred_schema(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Save and return the `infer_columns` result for use by `read_inferred_schema`."""
    return warehouse.replace(INFERRED_COLUMNS, infer_columns(lines))


def read_inferred_schema(
    warehouse: Warehouse, overrides: StructType | None = None
) -> StructType:
    """Load the inferred schema for ingestion. Types in `overrides` take precedence.

    If the column limit is exceeded, keep the most populated columns; ingestion rescues the rest.
    """
    base_schema = overrides or StructType()
    capacity = max(MAX_COLUMNS - len(base_schema), 0)
    columns = (
        warehouse.read(INFERRED_COLUMNS)
        .filter(
            ~F.col("column_name").isin(base_schema.names)
            & (F.col("fewest_names") <= capacity)
        )
        .orderBy(F.desc("value_count"), "column_name")
        .take(capacity)
    )
    inferred_fields = [
        StructField(
            column.column_name,
            STORED_TYPES[column.stored_type],
            True,
            {"inferred": True},
        )
        for column in columns
    ]
    return StructType(
        base_schema.fields + resolve_column_conflicts(inferred_fields, base_schema)
    )


def infer_folder_schema(
    landing_dir: str,
    warehouse: Warehouse,
    overrides: StructType | None = None,
    formats: Sequence[str] = FORMATS,
) -> StructType:
    """Return the saved schema, first inferring it from the files under `landing_dir` if missing."""
    if not warehouse.exists(INFERRED_COLUMNS):
        files = list_files(warehouse.spark, landing_dir).filter(has_format(formats))
        store_inferred_schema(
            warehouse, read_lines(materialize(files, "files"), landing_dir)
        )
    return read_inferred_schema(warehouse, overrides)


def detect_header_drift(
    headers: DataFrame, expected: Sequence[str] = SALES_COLUMNS
) -> DataFrame:
    """Report missing, added and reordered columns for files whose header differs from `expected`.

    `headers` must have the columns `file_path` and `header`.
    """
    expected_sql = f"array({', '.join(map(literal, expected))})"
    return headers.filter(f"header <> {expected_sql}").select(
        "file_path",
        *named_exprs(
            missing_columns=f"array_join(sort_array(array_except({expected_sql}, header)), ',')",
            added_columns=f"array_join(sort_array(array_except(header, {expected_sql})), ',')",
            reordered=(
                f"filter(header, name -> array_contains({expected_sql}, name))"
                f" <> filter({expected_sql}, name -> array_contains(header, name))"
            ),
        ),
    )
