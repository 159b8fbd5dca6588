"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds one part per `doc_id` range. Each part consists of three little-endian arrays:

* `<name>.tokens`: the concatenated token ids, as uint16 if the vocabulary fits and as uint32
  otherwise.
* `<name>.offsets`: the uint64 start offset of each document, followed by the final end offset.
* `<name>.docs`: the int64 `doc_id` of each document.

The Parquet table `manifest` lists the parts in order, each with its `base`: the number of tokens in
all preceding parts. Each task attempt writes under a unique name and the manifest is written last,
so a lost executor leaves at most some orphaned files.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import make_binary_column, split_by_size
from tillhouse.llm.ordering import sort_with_range_partitioning
from tillhouse.llm.tasks import select_id_and_text, slice_batches
from tillhouse.llm.tokens import BYTE_BPE, encode_documents, broadcast_encoder
from tillhouse.session import ship_package
from tillhouse.sources.folders import Folder, resolve_arrow_filesystem

IDS_PER_READ = 1 << 20

_PART_SCHEMA = (
    "part int, name string, id_bytes int, n_docs long, n_null_ids long, n_tokens long"
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str = BYTE_BPE, end_id: int = 0
) -> None:
    """Encode each text, append `end_id`, and write the token ids in ascending `doc_id` order.

    `path` must be a folder with no existing manifest that every executor can access through Arrow:
    a shared mount, HDFS or an object store. Null or empty text produces only `end_id`. Null ids sort
    first, and rows with duplicate ids are all written, with ties broken by text hash.
    """
    spark = docs.sparkSession
    root = Folder(spark, path).root
    encoder = broadcast_encoder(spark, tokenizer)
    max_token_id = max(_get_max_token_id(encoder.value.spec_text), end_id)
    token_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first_slice := next(slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
        filesystem, folder = resolve_arrow_filesystem(root)
        filesystem.create_dir(folder)
        counts = {"n_docs": 0, "n_null_ids": 0, "n_tokens": 0}
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(
                    filesystem.open_output_stream(f"{folder}/{name}.{extension}")
                )
                for extension in ("tokens", "offsets", "docs")
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_slice], slices):
                ids, batch_offsets = encode_documents(
                    encoder.value, batch["text"], end_id
                )
                tokens_file.write(ids.astype(token_dtype))
                offsets_file.write(
                    (counts["n_tokens"] + batch_offsets[1:]).astype("<u8")
                )
                doc_ids_file.write(
                    batch["doc_id"].fill_null(0).to_numpy().astype("<i8")
                )
                counts["n_docs"] += len(batch)
                counts["n_null_ids"] += batch["doc_id"].null_count
                counts["n_tokens"] += len(ids)
        entry = {
            "part": np.int32(partition_id),
            "name": name,
            "id_bytes": np.int32(token_dtype.itemsize),
        }
        yield pa.RecordBatch.from_pylist([entry | counts])

    sorted_df = sort_with_range_partitioning(
        select_id_and_text(docs), "doc_id", F.xxhash64("text")
    )
    base = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    sorted_df.mapInArrow(write_partition, _PART_SCHEMA).withColumn(
        "base", base
    ).write.parquet(f"{root}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian uint32 values. Files on a mounted filesystem are memory-mapped; on
    other filesystems, only the required byte ranges are fetched.
    """
    ship_package(spark)
    root = Folder(spark, path).root

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(root, part)

    manifest_df = spark.read.parquet(f"{root}/manifest")
    repartitioned_df = manifest_df.repartitionById(max(manifest_df.count(), 1), "part")
    return repartitioned_df.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_part(root: str, part: dict) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_arrow_filesystem(root)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with ExitStack() as stack:
        tokens_file, offsets, doc_ids = (
            stack.enter_context(open_file(f"{folder}/{part['name']}.{extension}"))
            for extension in ("tokens", "offsets", "docs")
        )
        offsets = np.frombuffer(offsets.read_buffer(), "<i8")
        doc_ids = np.frombuffer(doc_ids.read_buffer(), "<i8")
        for start, end in split_by_size(offsets, IDS_PER_READ):
            batch_offsets = offsets[start : end + 1] - offsets[start]
            buffer = tokens_file.read_buffer(int(batch_offsets[-1]) * part["id_bytes"])
            ids = np.frombuffer(
                buffer, f"<u{part['id_bytes']}", batch_offsets[-1]
            ).astype("<u4")
            is_null = np.arange(start, end) < part["n_null_ids"]
            columns = {
                "doc_id": pa.array(doc_ids[start:end], mask=is_null),
                "start": part["base"] + offsets[start:end],
                "n_tokens": np.diff(batch_offsets),
                "ids": make_binary_column(ids, batch_offsets),
            }
            yield pa.record_batch(columns)


def _get_max_token_id(spec_text: str) -> int:
    return max(Tokenizer.from_str(spec_text).get_vocab().values())
