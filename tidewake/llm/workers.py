"""Running vectorized Python inside Spark tasks, on blocks that bound memory and stay in the CPU's cache."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tidewake
from tidewake.llm.arrays import get_binary_buffers
from tidewake.session import new_scratch_path, shuffle_partitions
from tidewake.sources.files import create_file

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 1 << 11

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 23

_ARCHIVE = "tidewake-library.zip"

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, np.ndarray | pa.Array | list]


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on executors, also on those that replace lost ones, by way of the shared folder."""
    context = spark.sparkContext
    package = Path(tidewake.__file__).parent
    # A library that isn't a folder came in an archive, which Spark has already handed out.
    if not package.is_dir() or any(
        name.endswith(_ARCHIVE) for name in context.listFiles
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE}"
    create_file(spark, path, content.getvalue())
    context.addPyFile(path)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand rows to Python in batches of ``BATCH_BYTES``, unless the session names a size of its own.

    The JVM and the worker each hold several copies of a batch, all outside the heap. Spark reads the setting when a
    plan runs, so it has to stay set.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of at most ``size`` bytes and ``BLOCK_ROWS`` rows. A longer text is a block of its own."""
    bounds, first = get_binary_buffers(texts)[1], 0
    while first < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        end = min(max(fitting, first + 1), first + BLOCK_ROWS)
        yield slice(first, end)
        first = end


def iter_text_blocks(
    batches: Batches, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of some batches in :func:`blocks` of their column ``text``."""
    return (
        batch[block]
        for batch in batches
        for block in iter_block_slices(batch["text"], size)
    )


def per_text(
    spark: SparkSession,
    text: Column,
    compute: Callable[[pa.Array], pa.Array],
    schema: str,
    size: int = BLOCK_BYTES,
) -> Column:
    """A column computed from blocks of texts. ``compute`` is broadcast, together with any model that it is bound to."""
    shared = _broadcast_function(spark, compute)

    def over_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_block_slices(texts, size):
                yield shared.value(texts[block])
        _release_memory()

    # The result is deterministic, but the mark keeps the optimizer from computing it again for a filter.
    return arrow_udf(over_blocks, schema).asNondeterministic()(text)


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns by name."""
    shared = _broadcast_function(rows.sparkSession, compute)
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def over_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in shared.value(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, layout)
        _release_memory()

    over_batches.__name__ = getattr(compute, "func", compute).__name__.lstrip("_")
    return rows.mapInArrow(over_batches, fields)


def grouped(rows: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each value of an integer key together, for :func:`whole_groups`.

    A fixed number of partitions keeps adaptive execution from merging those whose few bytes are much work.
    """
    return rows.repartition(
        shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key)


def rebatch_by_key(
    batches: Batches, key: str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recut batches sorted by ``key`` to about ``size`` bytes without parting a group. The caller bounds the groups."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(1, size * batch.num_rows // batch.nbytes)
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            keys = part[key].to_numpy()
            last_group = int(np.searchsorted(keys, keys[-1]))
            if last_group or (pending and pending[0][key][0].as_py() != keys[0]):
                yield pa.concat_batches([*pending, part[:last_group]])
                pending = []
            pending.append(part[last_group:])
    if pending:
        yield pa.concat_batches(pending)


def _broadcast_function(spark: SparkSession, compute: Callable) -> Broadcast:
    distribute_library(spark)
    limit_arrow_batch_size(spark)
    return spark.sparkContext.broadcast(compute)


def _release_memory() -> None:
    """A worker outlives its task, and while it is idle Arrow would keep all that the task has freed."""
    pa.default_memory_pool().release_unused()
