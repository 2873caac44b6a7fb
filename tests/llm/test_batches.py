"""Test batch slicing and shipping the library to executors."""

import weakref
import zipfile

import pyarrow as pa

from wardhouse.llm import batches
from wardhouse.sources.scratch import scratch_scope


def test_slices_cover_each_row_once_within_byte_and_row_limits():
    texts = pa.array(["x" * 3_000_000, None, *[""] * 5000, *["y" * 100_000] * 40])
    chunks = [texts[row_slice] for row_slice in batches.slice_by_bytes(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert all(
        len(chunk) == 1 or len(chunk) < 1000 and chunk.nbytes < 2 * batches.SLICE_BYTES
        for chunk in chunks
    )


def test_library_archive_is_shipped_once_and_outlives_scratch_scope(spark, monkeypatch):
    shipped_paths = []
    monkeypatch.setattr(batches, "_supplied_contexts", weakref.WeakSet())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", shipped_paths.append)
    with scratch_scope(spark):
        batches.ship_library(spark)
        batches.ship_library(spark)
    [path] = (
        shipped_paths  # The archive must remain available to executors that start later.
    )
    assert (
        "wardhouse/llm/batches.py"
        in zipfile.ZipFile(path.removeprefix("file:")).namelist()
    )


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately corrupted text.
    corrupted_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert corrupted_df.select(batches.whole_text()).first()[0] == "a�b"
