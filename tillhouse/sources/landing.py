"""Distributed listing and reading of files in a landing folder.

Spark's built-in file sources skip names starting with `_` or `.`, cannot open names containing a
colon, and reread the whole batch for each name containing a bracket. Tills produce all of these,
so tasks use Arrow instead. Files are identified by their path relative to the landing folder.
"""

import codecs
import io
import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.expressions import named_exprs
from tillhouse.session import ship_package, get_conf_bytes
from tillhouse.sources.folders import Folder, resolve_arrow_filesystem
from tillhouse.sources.lines import explode_lines

FILE_COLUMNS = "file_path string, size_bytes long, landed_at timestamp"

# Folders down to this depth are distributed across tasks, which then list them recursively.
PARALLEL_LISTING_DEPTH = 2

# Opening a file costs about as much as reading this many bytes.
FILE_OPEN_COST_BYTES = 16 << 10
CHUNK_BYTES = 1 << 20
BLOCKS_PER_TASK = 4

_CHUNK_COLUMNS = (
    "file_path string, landed_at timestamp, start long, first_line binary, content binary, "
    "lines_before long, lines long"
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files with their size and modification time."""
    ship_package(spark)
    root = Folder(spark, folder).root
    schema = to_arrow_schema(StructType.fromDDL(FILE_COLUMNS))

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        """Replace each folder entry (identified by a null size) with its contents."""
        file_types = (
            [FileType.File] if recursive else [FileType.File, FileType.Directory]
        )

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_dir = resolve_arrow_filesystem(root)
            for batch in batches:
                yield batch.filter(batch["size_bytes"].is_valid()).cast(schema)
                for path in (
                    batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
                ):
                    selector = FileSelector(
                        f"{base_dir}/{path}".rstrip("/"), bool(path), recursive
                    )
                    rows = [
                        (entry.path[len(base_dir) + 1 :], entry.size, entry.mtime)
                        for entry in fs.get_file_info(selector)
                        if entry.type in file_types
                    ]
                    yield _to_record_batch(rows, schema)

        return entries.mapInArrow(list_partition, FILE_COLUMNS)

    root_entry = named_exprs(
        file_path="''", size_bytes="bigint(NULL)", landed_at="timestamp(NULL)"
    )
    entries = spark.range(1, numPartitions=1).select(root_entry)
    for _ in range(PARALLEL_LISTING_DEPTH):
        entries = expand_folders(entries, recursive=False)
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return expand_folders(entries, recursive=True)


def read_lines(files: DataFrame, folder: str, numbered: bool = False) -> DataFrame:
    """Read files returned by `list_files` into a lines DataFrame that includes `landed_at`.

    Large files are split across tasks. `line_number` is null after a file's first block unless
    `numbered` is set, which adds a pass to count lines. Missing files are skipped.
    """
    spark = files.sparkSession
    ship_package(spark)
    root = Folder(spark, folder).root
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_COLUMNS))
    files = files.where("size_bytes > 0")
    total_bytes = (
        files.selectExpr(f"sum(size_bytes + {FILE_OPEN_COST_BYTES})").first()[0] or 1
    )
    task_bytes = min(
        max(
            math.ceil(total_bytes / spark.sparkContext.defaultParallelism), CHUNK_BYTES
        ),
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"),
    )
    block_bytes = math.ceil(task_bytes / BLOCKS_PER_TASK)
    blocks = files.selectExpr(
        "*", f"explode(sequence(0L, size_bytes - 1, {block_bytes}L)) AS start"
    )
    end = named_exprs(
        end=f"if(start + {block_bytes} < size_bytes, start + {block_bytes}, NULL)"
    )
    blocks = blocks.select("file_path", "landed_at", "start", *end)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = resolve_arrow_filesystem(root)
        chunks, buffered_bytes = [], 0
        for block in (block for batch in batches for block in batch.to_pylist()):
            for chunk in _read_chunks(fs, base_dir, **block):
                chunks.append(chunk)
                buffered_bytes += len(chunk["content"]) + len(chunk["first_line"])
                if buffered_bytes >= CHUNK_BYTES:
                    yield _to_record_batch(chunks, schema)
                    chunks, buffered_bytes = [], 0
        yield _to_record_batch(chunks, schema)

    def read_blocks(df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(
            math.ceil(total_bytes / task_bytes), "file_path", "start"
        )
        return repartitioned.mapInArrow(read_partition, _CHUNK_COLUMNS)

    if numbered:
        line_counts = (
            read_blocks(blocks.where("end IS NOT NULL"))
            .groupBy("file_path", "start")
            .agg(*named_exprs(lines="sum(lines)"))
        )
        offset = "sum(lines) OVER (PARTITION BY file_path ORDER BY start) - lines AS lines_before"
        blocks = blocks.join(line_counts, ["file_path", "start"], "left").fillna(
            0, "lines"
        )
        blocks = blocks.selectExpr("*", offset).drop("lines")
    string_columns = {
        name: F.col(name).cast("string") for name in ("first_line", "content")
    }
    return explode_lines(read_blocks(blocks).withColumns(string_columns), "landed_at")


def file_exists(spark: SparkSession, folder: str, path: Column) -> Column:
    """Return a boolean column for whether `path` is a file under `folder`; null for a null path."""
    ship_package(spark)
    root = Folder(spark, folder).root

    def check_exists(paths: pa.Array) -> pa.Array:
        fs, base_dir = resolve_arrow_filesystem(root)
        exists = [
            p and fs.get_file_info(f"{base_dir}/{p}").is_file for p in paths.to_pylist()
        ]
        return pa.array(exists, pa.bool_())

    return F.arrow_udf(check_exists, "boolean")(path)


def _read_chunks(
    fs: FileSystem, top: str, end: int | None, lines_before: int | None = None, **block
) -> Iterator[dict]:
    """Yield the lines that start within a block in chunks, each without its trailing newline."""
    try:
        file = io.BufferedReader(fs.open_input_file(f"{top}/{block['file_path']}"))
    except FileNotFoundError:
        return
    with file:
        first_line = file.readline()
        if block["start"]:
            file.seek(block["start"] - 1)
            file.readline()
        else:
            file.seek(
                len(codecs.BOM_UTF8) if first_line.startswith(codecs.BOM_UTF8) else 0
            )
            lines_before = 0
        block["first_line"] = first_line.removeprefix(codecs.BOM_UTF8).removesuffix(
            b"\n"
        )
        while content := file.read(
            max(min((end or math.inf) - file.tell(), CHUNK_BYTES), 0)
        ):
            if not content.endswith(b"\n"):
                content += file.readline()
            content = content.removesuffix(b"\n")
            line_count = content.count(b"\n") + 1
            yield block | {
                "content": content,
                "lines_before": lines_before,
                "lines": line_count,
            }
            if lines_before is not None:
                lines_before += line_count


def _to_record_batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
