"""Split landing files into a lines DataFrame, with each row carrying its file's header.

Spark's CSV reader maps fields by position, so reordered or missing columns would silently shift
values. Reading text lines and attaching each file's header allows fields to be mapped by name.

The lines DataFrame has the columns `file_path`, `line_number` (1-based), `line` (without the line
terminator), `is_json` and `header` (the CSV column names, null for JSON).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.formats import csv_fields

FORMATS = ("csv", "json")

LARGE_FILE_BYTES = 1 << 20

_IS_JSON = "endswith(file_path, '.json')"


def has_format(formats: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether the `file_path` extension is in `formats`."""
    if not formats or not set(formats) <= set(FORMATS):
        raise ValueError(f"formats must be some of {FORMATS}, not {formats!r}")
    return (
        "(" + " OR ".join(f"endswith(file_path, '.{name}')" for name in formats) + ")"
    )


def explode_lines(chunks: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode file chunks into one row per line, preserving `passthrough_columns`.

    Each chunk has `file_path`, the file's `first_line`, `content` and a `lines_before` offset.
    """
    columns = ("is_json", "header", *passthrough_columns)
    line = named_exprs(
        line_number="lines_before + pos + 1", line=_strip_carriage_return_sql("col")
    )
    return (
        _with_header(chunks)
        .selectExpr(
            "file_path", "lines_before", *columns, r"posexplode(split(content, '\n'))"
        )
        .select("file_path", *line, *columns)
    )


def extract_archived_headers(
    files: DataFrame, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Return non-empty files (`file_path`, `content`) with `is_json` and `header` added."""
    return _with_header(_files_to_chunks(files, formats))


def extract_archived_lines(
    files: DataFrame, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Convert a DataFrame of `file_path` and `content` into a lines DataFrame.

    Lines from large files are repartitioned across the cluster before parsing.
    """
    chunks = _files_to_chunks(files, formats)
    is_large = F.expr(f"octet_length(content) > {LARGE_FILE_BYTES}")
    num_tasks = files.sparkSession.sparkContext.defaultParallelism
    large = explode_lines(chunks.filter(is_large)).repartition(
        num_tasks, "file_path", "line_number"
    )
    return explode_lines(chunks.filter(~is_large)).unionByName(large)


def _files_to_chunks(files: DataFrame, formats: Sequence[str]) -> DataFrame:
    chunk_columns = named_exprs(
        first_line=r"substring_index(content, '\n', 1)", lines_before="0L"
    )
    matching_files = files.filter(f"{has_format(formats)} AND content <> ''")
    return matching_files.select("file_path", "content", *chunk_columns)


def _with_header(chunks: DataFrame) -> DataFrame:
    header_sql = f"if(first_line = '', array(), {csv_fields('first_line')})"
    return chunks.withColumn(
        "first_line", F.expr(_strip_carriage_return_sql("first_line"))
    ).select(
        "*",
        *named_exprs(is_json=_IS_JSON, header=f"if({_IS_JSON}, NULL, {header_sql})"),
    )


def _strip_carriage_return_sql(line: str) -> str:
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
