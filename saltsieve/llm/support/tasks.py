"""Run this package's array code inside Spark tasks, on slices of bounded size."""

import ctypes
import io
import math
import sys
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
)

import saltsieve
from saltsieve.llm.support.columns import null_to_empty
from saltsieve.storage import files
from saltsieve.storage.scratch import make_scratch_path

# Bytes of text a task processes at a time. The derived arrays use about 20x as much memory.
SLICE_BYTES = 4 << 20

# Per-row overhead added to the text size, so that empty texts also count toward the slice limit.
_ROW_OVERHEAD_BYTES = 64

# Results this small free too little memory to be worth returning it to the OS.
_SMALL_RESULT_BYTES = 64 << 10

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# malloc_trim is only available in glibc.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)

_package_recipients = weakref.WeakSet()
_ship_package_lock = threading.Lock()

Batches = Iterator[pa.RecordBatch]


def map_texts(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition in slices, replacing null ``text`` with an empty string.

    A slice holds about ``slice_bytes`` of text. Texts are never split, so a longer text exceeds
    that limit.
    """
    filled_df = df.withColumn("text", null_to_empty("text"))
    return map_batches(
        filled_df, lambda batches: func(_slice_batches(batches, slice_bytes)), schema
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after shipping this package to the executors."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``applyInArrow`` after shipping this package. The caller must keep groups small."""
    _ship_package(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        if group.nbytes > SLICE_BYTES:
            _release_unused_memory()
        return func(group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def stream_groups(
    df: DataFrame, keys: Iterable[str], func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Like ``map_groups``, but streams batches, so groups and their results need not fit in memory."""
    _ship_package(df.sparkSession)

    def process_group(batches: Batches) -> Batches:
        for result in func(batches):
            yield result
            if result.nbytes > _SMALL_RESULT_BYTES:
                _release_unused_memory()

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[[str], Column]:
    """Create a UDF that applies ``func`` to texts in slices, replacing nulls with empty strings."""
    _ship_package(spark)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        slices = _slice_batches([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([func(batch["text"]) for batch in slices]))

    return lambda text: text_udf(make_valid_utf8(null_to_empty(text)))


def estimate_num_partitions(df: DataFrame, bytes_per_partition: int) -> int:
    """Estimate the partition count that gives about ``bytes_per_partition`` of ``text`` in each."""
    total_bytes = df.select(
        F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / bytes_per_partition))


def _slice_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)
            _release_unused_memory()


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy otherwise retain it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so that it need not be installed on them.

    Also cap Arrow batches at the slice size, unless the session already sets a limit. Larger
    batches only use more off-heap memory, in both the JVM and the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, SLICE_BYTES)
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc in _package_recipients:
            return
        package_dir = Path(saltsieve.__file__).parent
        archive = io.BytesIO()
        # If not a directory, the package came from an archive that spark-submit already distributed.
        if package_dir.is_dir():
            with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
                for module in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            path = f"{make_scratch_path(spark, 'library')}.zip"
            files.write_bytes(spark, path, archive.getvalue())
            sc.addPyFile(files.get_qualified_uri(spark, path))
        _package_recipients.add(sc)
