"""Run NumPy and Arrow code in Spark tasks on slices of bounded size."""

import functools
import io
import itertools
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playshelf.sources.folder import Folder
from playshelf.sources.scratch import output_folder

# Intermediate arrays are roughly a dozen times the text size and are fastest in the CPU cache.
SLICE_BYTES = 512 * 1024

# Several copies of a batch are held off-heap during transfer between the JVM and Python. Spark's
# default of 64 MB can exceed an executor's memory overhead.
BATCH_BYTES = 4 * 1024**2
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_applications_with_library: set[str] = set()
_library_upload_lock = threading.Lock()


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, replacing existing columns with the same names.

    `func` takes one Arrow array per input and returns one array or list per new column. Each call
    receives about `slice_bytes` of the first input. Only the input columns leave the JVM.
    """
    prepare_executors(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute_columns(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    passthrough_cols = [
        quoted_col(name)
        for name in df.columns
        if name.lower() not in output_schema.names
    ]
    # Wrap the UDF in a generator so filtering on a new column cannot make Spark evaluate it twice.
    return df.select(
        *passthrough_cols,
        F.inline(F.array(F.arrow_udf(compute_columns, output_schema)(*inputs))),
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition. It yields output batches as one array or list per column."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like `map_batches`, but `func` consumes and yields row tuples."""
    return map_batches(
        df,
        lambda batches: _rows_to_column_batches(func(_batches_to_rows(batches))),
        schema,
    )


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or list array into slices of about `slice_bytes`, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_func(values).fill_null(0).to_numpy().astype(np.int64) + 16
    )
    split_points = np.flatnonzero(np.diff(cumulative_sizes // slice_bytes)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *split_points.tolist(), len(values)])
    )


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_utf8(name: str) -> Column:
    """Cast a column to an Arrow-safe string, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(quoted_col(name).cast("string"))


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write an application-scoped file to the shared folder and return its path."""
    folder = Folder(spark, output_folder(spark, None))
    folder.create_file(name, content)
    return f"{folder.full_path()}/{name}"


def prepare_executors(spark: SparkSession) -> None:
    """Distribute this library to executors and cap the Arrow batch size if not already set."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    with _library_upload_lock:
        if sc.applicationId not in _applications_with_library:
            name = f"playshelf-{uuid.uuid4().hex}.zip"
            sc.addPyFile(write_shared_file(spark, name, _build_library_zip()))
            _applications_with_library.add(sc.applicationId)


@functools.cache
def _build_library_zip() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("playshelf", resources.files("playshelf"))]
        for path, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, len(batch) * SLICE_BYTES // (batch.nbytes + 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def _rows_to_column_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(
            len(value) if isinstance(value, (str, bytes)) else 8 for value in row
        )
        if size >= SLICE_BYTES:
            yield list(zip(*pending))
            pending, size = [], 0
    if pending:
        yield list(zip(*pending))
