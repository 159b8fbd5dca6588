"""Parse lines from landing files into typed records and detect malformed records."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tillhouse.functions.expressions import literal
from tillhouse.functions.formats import (
    csv_fields,
    csv_values,
    json_members,
    json_names,
    json_values,
    typed,
    typed_losslessly,
)
from tillhouse.schema import INGEST_METADATA_COLUMNS, RESCUED, SALE_MONTH, SALES_SCHEMA

MALFORMED = "malformed_records"

# Fields beyond this limit go into the rescued values map instead of their own columns.
MAX_COLUMNS = 2_000

IS_HEADER = "(NOT is_json AND line_number <=> 1)"

# Column names reserved for ingestion metadata and layers downstream of bronze.
_RESERVED_COLUMNS = (
    *INGEST_METADATA_COLUMNS,
    SALE_MONTH,
    "failed_rules",
    "is_recovered",
)


def source_name(field: StructField) -> str:
    """Return the CSV header name or JSON key that a column is read from."""
    return field.metadata.get("source_name", field.name)


def is_inferred(field: StructField) -> bool:
    """Return whether a column's type was inferred, in which case casts must be lossless."""
    return field.metadata.get("inferred", False)


def get_source_schema(schema: StructType) -> StructType:
    """Return a bronze schema without its ingestion metadata columns."""
    return StructType(
        [field for field in schema if field.name not in INGEST_METADATA_COLUMNS]
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Drop header and empty lines, and add the parsed CSV `fields` or JSON `members`."""
    return split_lines(lines.filter(f"NOT {IS_HEADER}"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Like `split_records`, but keep the CSV headers too."""
    return lines.filter("line <> ''").selectExpr(
        "*",
        f"if(is_json, NULL, {csv_fields('line')}) AS fields",
        f"if(is_json, {json_members('line')}, NULL) AS members",
    )


def parse_records(
    lines: DataFrame,
    schema: StructType = SALES_SCHEMA,
    rescue: bool = False,
    **extra_columns: str,
) -> DataFrame:
    """Parse lines into records with the `schema` columns followed by `extra_columns`.

    Missing or uncastable values become null, as do all fields of an invalid JSON line. `rescue`
    appends a `rescued_values` column with values no other column captured, or null if none.
    `extra_columns` are SQL expressions evaluated against the lines DataFrame.
    """
    casts = [
        f"{_cast_field_sql(i, field)} AS value_{i}" for i, field in enumerate(schema)
    ]
    records = _with_raw_values(split_records(lines), schema.fields).selectExpr(
        "*", *casts
    )
    if rescue:
        parsed = (
            f"nvl2(value_{i}, {literal(source_name(f))}, NULL)"
            for i, f in enumerate(schema)
        )
        records = _with_unknown_fields(records, parsed)
        extra_columns[RESCUED.name] = (
            "if(size(others) > 0, map_from_entries(others), NULL)"
        )
    columns = (*(f"value_{i}" for i in range(len(schema))), *extra_columns.values())
    return records.selectExpr(*columns).toDF(*schema.names, *extra_columns)


def find_malformed_records(
    lines: DataFrame, schema: StructType = SALES_SCHEMA
) -> DataFrame:
    """Return one row per record with invalid JSON, a wrong field count or a type mismatch."""
    non_string_fields = sorted(
        (field for field in schema if not isinstance(field.dataType, StringType)),
        key=source_name,
    )
    type_checks_sql = "".join(
        f", if(text_{i} IS NOT NULL AND {_cast_field_sql(i, field)} IS NULL,"
        f" {literal(source_name(field))}, NULL)"
        for i, field in enumerate(non_string_fields)
    )
    # Use explode to drop valid records; a filter would parse each line a second time.
    reason_sql = """explode(CASE
        WHEN is_json AND members IS NULL THEN array('broken_json')
        WHEN array_size(fields) < array_size(header) THEN array('too_few_fields')
        WHEN array_size(fields) > array_size(header) THEN array('too_many_fields')
        WHEN ill_typed <> '' THEN array('ill_typed')
    END)"""
    return (
        _with_raw_values(split_records(lines), non_string_fields)
        .selectExpr("*", f"concat_ws(','{type_checks_sql}) AS ill_typed")
        .selectExpr(
            "file_path", "line_number", "line", "ill_typed", f"{reason_sql} AS reason"
        )
        .selectExpr(
            "file_path",
            "line_number",
            "reason",
            "if(reason = 'ill_typed', ill_typed, NULL) AS bad_columns",
            "line AS raw_line",
        )
    )


def find_unknown_columns(lines: DataFrame, schema: StructType) -> list[StructField]:
    """Return string fields for source columns that are not in `schema` and have at least one value.

    If the column limit is exceeded, keep the most frequent. A record that exceeds the limit on its
    own is assumed to have data in its field names and is ignored so it cannot displace others.
    """
    capacity = max(MAX_COLUMNS - len(schema), 0)
    known_names = [literal(source_name(field)) for field in schema]
    candidates = lines.filter(
        f"is_json OR array_size(array_except(header, {_string_array_sql(known_names)})) > 0"
    )
    counts = (
        _with_unknown_fields(split_records(candidates), known_names)
        .selectExpr(
            f"explode(if(size(others) <= {capacity}, others.name, NULL)) AS name"
        )
        .groupBy("name")
        .count()
        .orderBy("count", "name", ascending=[False, True])
        .take(capacity)
    )
    return resolve_column_conflicts(
        [StructField(name, StringType()) for name, _ in counts], schema
    )


def resolve_column_conflicts(
    fields: Sequence[StructField], schema: StructType
) -> list[StructField]:
    """Rename `fields` to avoid collisions with `schema` and with lineage or other reserved columns.

    Spark column names are case-insensitive, so names that collide ignoring case get a numeric
    suffix. `source_name` returns the original name.
    """
    used_names = {name.lower() for name in (*schema.names, *_RESERVED_COLUMNS)}
    resolved_fields = []
    for field in sorted(fields, key=source_name):
        name = base_name = field.name.replace("$", "_") or "unnamed"
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        metadata = field.metadata | {"source_name": field.name}
        resolved_fields.append(StructField(name, field.dataType, metadata=metadata))
    return resolved_fields


def _cast_field_sql(index: int, field: StructField) -> str:
    cast_fn = typed_losslessly if is_inferred(field) else typed
    return cast_fn(f"text_{index}", field.dataType, "is_json")


def _string_array_sql(elements: Iterable[str]) -> str:
    return f"CAST(array({', '.join(elements)}) AS array<string>)"


def _with_unknown_fields(records: DataFrame, known_names: Iterable[str]) -> DataFrame:
    """Add `others`, an array of (`name`, `value`) for populated fields not in `known_names`."""
    names_sql = f"array_except(if(is_json, {json_names('members')}, header), {_string_array_sql(known_names)})"
    json_sql = json_values("members", "names")
    csv_sql = csv_values("fields", "header", "names")
    to_struct_sql = "(name, value) -> named_struct('name', name, 'value', value)"
    entries_sql = (
        f"zip_with(names, if(is_json, {json_sql}, {csv_sql}), {to_struct_sql})"
    )
    has_value = (
        "it.name IS NOT NULL AND if(is_json, it.value IS NOT NULL, it.value <> '')"
    )
    return records.selectExpr("*", f"{names_sql} AS names").selectExpr(
        "*", f"filter({entries_sql}, it -> {has_value}) AS others"
    )


def _with_raw_values(records: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Add a `text_<i>` column with the raw string value of each field, or null if missing."""
    names_sql = _string_array_sql(literal(source_name(field)) for field in fields)
    unquoted = (
        isinstance(f.dataType, NumericType) and not is_inferred(f) for f in fields
    )
    json_sql = json_values(
        "members", names_sql, f"array({', '.join([*map(str, unquoted), 'false'])})"
    )
    csv_sql = csv_values("fields", "header", names_sql)
    raw_columns = (
        f"nullif(get(texts, {i}), missing) AS text_{i}" for i in range(len(fields))
    )
    return records.selectExpr(
        "*",
        f"if(is_json, {json_sql}, {csv_sql}) AS texts",
        "if(is_json, NULL, '') AS missing",
    ).selectExpr("*", *raw_columns)
