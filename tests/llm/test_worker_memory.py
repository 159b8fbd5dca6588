"""Tests for Python worker memory usage during and after encoding."""

import gc
import tracemalloc

import pyarrow as pa
import pytest

from tests.llm.texts import make_documents_df, library
from tillhouse.llm.packing import pack_by_retrieval
from tillhouse.llm.token_counts import length_histogram
from tillhouse.llm.tokens import BYTE_BPE, CachingEncoder, library_encoder


@pytest.mark.parametrize("job", [pack_by_retrieval, length_histogram])
def test_reused_workers_do_not_retain_encoders(spark, job):
    def count_caches(batches):
        for _ in batches:
            num_caches = sum(type(obj) is CachingEncoder for obj in gc.get_objects())
            yield pa.record_batch({"caches": [num_caches]})

    assert job(make_documents_df(spark, ["some words", "and some more"])).collect()
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    counts = spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        count_caches, "caches long"
    )
    assert {row.caches for row in counts.collect()} == {0}


def test_word_cache_allocates_less_than_40_mib():
    encode = library_encoder(library(BYTE_BPE).to_str())
    tracemalloc.start()
    try:
        CachingEncoder(encode)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 << 20
