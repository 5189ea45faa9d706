"""DataFrame steps that the corpus operators share."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatwright.llm.arrays import lengths_to_offsets
from seatwright.sources.scratch import new_scratch_path, scratch_scope

Kernel = Callable[[pa.RecordBatch], Mapping[str, Any]]

# Under this name a kernel says which input row each of its output rows belongs to, if they are not one to one.
ROW_INDEX_COLUMN = "_row"

_SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 512

_STEP_SETTINGS = {
    # A step that has stored its result no longer needs its shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split a join's hot keys even where the step after it then needs a shuffle of its own.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class PerTask(NamedTuple):
    """A kernel with tables or caches of its own. Each task builds one, and frees it as soon as it ends.

    One whose tables are large makes room for them with fewer ``slice_bytes`` at a time.
    """

    build: Callable[[], Kernel]
    slice_bytes: int = _SLICE_BYTES


def map_texts(
    docs: DataFrame,
    kernel: Kernel | PerTask,
    ddl: str,
    keep: Sequence[str] | None = None,
    reads: Sequence[str] = (),
) -> DataFrame:
    """The columns ``keep`` (by default all) followed by those of ``ddl``, which replace any of the same name.

    ``kernel`` computes the new columns from ``text`` and ``reads``. It gets whole rows with about two megabytes of
    text at a time, so its memory does not depend on the size of a partition.
    """
    texts = docs.withColumn("text", F.col("text").cast("string"))
    return map_rows(texts, kernel, ddl, keep, ["text", *reads])


def map_rows(
    frame: DataFrame,
    kernel: Kernel | PerTask,
    ddl: str,
    keep: Sequence[str] | None,
    reads: Sequence[str],
) -> DataFrame:
    """Like :func:`map_texts` for any columns. The first of ``reads``, a text or a vector, sizes the slices."""
    added = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(added))
    kept = [
        name
        for name in (frame.columns if keep is None else keep)
        if name.lower() not in added.names
    ]
    # Columns that are only carried travel under plain names, because mapInArrow cannot take every name.
    aliases = {name: f"_kept_{place}" for place, name in enumerate(kept)} | {
        name: name for name in reads
    }
    inputs = frame.select(
        *(column(name).alias(alias) for name, alias in aliases.items())
    )

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, size = (
            (kernel.build(), kernel.slice_bytes)
            if isinstance(kernel, PerTask)
            else (kernel, _SLICE_BYTES)
        )
        for batch in slice_batches(batches, reads[0], size):
            found = compute(batch)
            carried = [batch[aliases[name]] for name in kept]
            if ROW_INDEX_COLUMN in found:
                carried = [values.take(found[ROW_INDEX_COLUMN]) for values in carried]
            computed = [pa.array(found[field.name], field.type) for field in fields]
            yield pa.record_batch(carried + computed, kept + added.names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from apply(batches)
        _release_unused_memory()

    return inputs.mapInArrow(
        run, StructType([*(frame.schema[name] for name in kept), *added])
    )


def _release_unused_memory() -> None:
    """A worker outlives its task, and Arrow and the C library would keep what the kernel and its batches freed."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slice_batches(
    batches: Iterable[pa.RecordBatch], name: str, size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of the column ``name``."""
    for batch in batches:
        values = batch[name]
        is_vector = pa.types.is_nested(values.type)
        sizes = (
            pc.multiply(pc.list_value_length(values), 8)
            if is_vector
            else pc.binary_length(values)
        )
        offsets = lengths_to_offsets(
            sizes.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
        )[:-1]
        starts = np.flatnonzero(np.diff(offsets // size, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def column(name: str) -> Column:
    """A column by its exact name, which may hold dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def row_key() -> Column:
    """Tells documents apart even where ids are null or repeat, and spreads the copies of one text evenly."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def to_keyed_struct(docs: DataFrame) -> DataFrame:
    """Each document as ``key`` and one struct ``doc``, so that its columns cannot clash with those joined to it."""
    return docs.select(
        row_key().alias("key"), F.struct(*map(column, docs.columns)).alias("doc")
    )


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run the decorated step at once, store its result in the shared folder, and free all else that it wrote."""

    @wraps(step)
    def run(frame: DataFrame, *args: Any, **options: Any) -> DataFrame:
        spark = frame.sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with scratch_scope(spark), configured(spark, _STEP_SETTINGS):
            result = step(frame, *args, **options)
            result.write.parquet(path)
        return spark.read.load(path, "parquet", result.schema)

    return run


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply the ``settings`` to what runs inside the block, and then restore the session's own."""
    earlier = {
        key: was
        for key, value in settings.items()
        if (was := spark.conf.get(key)) != value
    }
    for key in earlier:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in earlier.items():
            spark.conf.set(key, value)
