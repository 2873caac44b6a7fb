"""Helpers for running vectorised Python over Arrow batches, in slices of bounded size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

import wardhouse
from wardhouse.sources import folders
from wardhouse.sources.scratch import get_application_dir

SLICE_BYTES = 1 << 20
# Minimum size assumed per row, which caps the row count of a slice of very short texts.
_LEAST_ROW_BYTES = 1 << 11

_supplied_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors. No-op if it was submitted as an archive."""
    package_dir = Path(wardhouse.__file__).parent
    if spark.sparkContext in _supplied_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    # Replacement executors fetch the archive later, so it must outlive any scratch scope.
    path = f"{get_application_dir(spark)}/library-{uuid.uuid4().hex}.zip"
    folders.create_small_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _supplied_contexts.add(spark.sparkContext)


def whole_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(whole_text(), 256), 1, 32))


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of about ``slice_bytes`` each. A single value is never split."""
    if not len(values):
        return
    is_string = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
    sizes = (
        pc.binary_length(values).fill_null(0)
        if is_string
        else np.full(len(values), values.nbytes // len(values))
    )
    sizes = np.maximum(sizes, _LEAST_ROW_BYTES)
    target_bytes = sizes.sum() / max(round(sizes.sum() / slice_bytes), 1)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(values)])


def apply_arrow_batched(
    func: Callable[..., object],
    return_type: pa.DataType,
    *cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, slicing each batch by the byte size of the first column.

    ``func`` must return an Arrow array of type ``return_type``, or a list convertible to one.
    """
    ship_library(SparkSession.active())

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_bytes(arrays[0], slice_bytes):
                yield pa.array(
                    func(*(array[row_slice] for array in arrays)), return_type
                )
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(evaluate, from_arrow_type(return_type))(*cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is unpacked with a generator expression so that a later filter on a field does not recompute it.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    temp_names = [unique_column_name(df, f"new_{name}") for name in field_names]
    unpacked_df = df.select("*", F.inline(F.array(struct_col)).alias(*temp_names))
    return unpacked_df.drop(*field_names).withColumnsRenamed(
        dict(zip(temp_names, field_names))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
