"""SQL expressions for parsing CSV and JSON Lines records and strictly casting their values."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.expressions import literal

_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Spark's JSON reader round-trips numbers through doubles and cannot distinguish 12 from "12". Each
# unquoted number is therefore converted to a string prefixed with this Unicode noncharacter before
# parsing. Literal or JSON-escaped occurrences in the data get a temporary underscore suffix.
_NUMBER_MARKER = "\uffff"
_ESCAPED_MARKER = f"{_NUMBER_MARKER}_"
_MARKER_IN_DATA = rf"{_NUMBER_MARKER}|(?<!\\)(?:\\\\)*+\\u[fF]{{4}}"
_UP_TO_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_JSON_WHITESPACE = " \t\r"

# A leading zero indicates an identifier, such as a zip code. A double always preserves 15 digits.
_WHOLE_NUMBER = r"-?(0|[1-9]\d*)"
_EXACT_DOUBLE = rf"(?!(\D*\d){{16}}){_WHOLE_NUMBER}(\.\d+)?"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"


def csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into an array of unquoted fields."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(_CSV_FIELD)}, 1)"
    is_quoted = """startswith(field, '"') AND endswith(field, '"') AND field <> '"'"""
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted_fields = (
        f"transform({raw_fields}, field -> if({is_quoted}, {unescaped}, field))"
    )
    return f"""if(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""


def json_members(line: str) -> str:
    """Return SQL that parses a JSON line into a map, or null unless it is one complete object.

    Use `json_names` and `json_values` to read the result.
    """
    may_contain_marker = " OR ".join(
        f"contains({line}, {literal(substring)})"
        for substring in (_NUMBER_MARKER, r"\uf", r"\uF")
    )
    with_underscores = f"regexp_replace({line}, {literal(_MARKER_IN_DATA)}, '$0_')"
    escaped = f"if({may_contain_marker}, {with_underscores}, {line})"
    pattern = literal(_UP_TO_NEXT_NUMBER + _JSON_NUMBER)
    marked = f"""regexp_replace({escaped}, {pattern}, '$1"{_NUMBER_MARKER}$2"')"""
    # Spark stops parsing after the first value. To detect trailing content, wrap the line in an
    # array with a sentinel object that cannot occur in the data and must parse second and last.
    wrapped = f"""concat('[', {marked}, ',{{"{_NUMBER_MARKER}":""}}]')"""
    objects = f"from_json({wrapped}, 'array<map<string, string>>', {_STRICT_JSON})"
    is_single_object = f"size(found) = 2 AND get(found, 1)['{_NUMBER_MARKER}'] = ''"
    members = f"transform(array({objects}), found -> if({is_single_object}, found[0], NULL))[0]"
    return f"if(endswith(btrim({line}, {literal(_JSON_WHITESPACE)}), '}}'), {members}, NULL)"


def json_names(members: str) -> str:
    """Return SQL for the array of distinct keys in a `json_members` map."""
    return f"transform(array_distinct(map_keys({members})), key -> {_unescape_marker('key')})"


def json_values(
    members: str, names: str, numeric_flags: str = "array_repeat(false, 0)"
) -> str:
    """Return SQL that looks up the raw value of each of `names` in a `json_members` map.

    Where the `numeric_flags` array is true, values other than JSON numbers are wrapped in quotes.
    """
    nested_json = f"""regexp_replace(value, '"{_NUMBER_MARKER}([^_"]+)"', '$1')"""
    raw_value = f"""CASE
        WHEN startswith(value, '{_NUMBER_MARKER}') AND NOT startswith(value, '{_ESCAPED_MARKER}')
            THEN substr(value, 2)
        WHEN is_number THEN concat('"', value, '"')
        WHEN startswith(value, '[') OR startswith(value, '{{') THEN {nested_json}
        ELSE value
    END"""
    values = f"transform({names}, name -> {members}[replace(name, '{_NUMBER_MARKER}', '{_ESCAPED_MARKER}')])"
    return f"zip_with({values}, {numeric_flags}, (value, is_number) -> {_unescape_marker(raw_value)})"


def csv_values(fields: str, header: str, names: str) -> str:
    """Return SQL that selects `fields` by header name. The length may differ from `names`."""
    by_name = f"transform({names}, name -> get({fields}, int(array_position({header}, name)) - 1))"
    return f"if({header} = {names}, {fields}, {by_name})"


def regex_fullmatch(text: str, pattern: str) -> str:
    """Return SQL that checks whether all of `text` matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def typed(text: str, data_type: DataType, is_json: str = "false") -> str:
    """Return SQL for a strict cast: null where a plain cast would trim, truncate or coerce."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        is_valid = regex_fullmatch(text, r"-?\d+")
    elif isinstance(data_type, DecimalType):
        fraction_pattern = rf"(\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        is_valid = regex_fullmatch(text, rf"-?\d+{fraction_pattern}")
    elif isinstance(data_type, FractionalType):
        is_valid = regex_fullmatch(text, r"-?\d+(\.\d+)?([eE][+-]?\d+)?")
    elif isinstance(data_type, DateType):
        is_valid = regex_fullmatch(text, _DATE)
    elif isinstance(data_type, (TimestampNTZType, TimestampType)):
        json_match = regex_fullmatch(text, f"{_DATE}T{_TIME}")
        csv_match = regex_fullmatch(text, f"{_DATE} {_TIME}")
        is_valid = f"if({is_json}, {json_match}, {csv_match})"
    else:
        raise TypeError(
            f"sales files cannot hold a column of type {data_type.simpleString()}"
        )
    return f"if({is_valid}, try_cast({text} AS {data_type.simpleString()}), NULL)"


def typed_losslessly(text: str, data_type: DataType, is_json: str = "false") -> str:
    """Like `typed`, but also yield null if a number would lose leading zeros or precision."""
    value = typed(text, data_type, is_json)
    if isinstance(data_type, IntegralType):
        return f"if({regex_fullmatch(text, _WHOLE_NUMBER)}, {value}, NULL)"
    if isinstance(data_type, FractionalType):
        return f"if({regex_fullmatch(text, _EXACT_DOUBLE)}, {value}, NULL)"
    return value


def _unescape_marker(text: str) -> str:
    return f"replace({text}, '{_ESCAPED_MARKER}', '{_NUMBER_MARKER}')"
