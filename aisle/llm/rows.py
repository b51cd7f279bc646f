"""Small helpers shared by the text operators: row keys, written tables, bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from aisle.session import new_run_dir

#: Columns that identify a row of documents: its id and a hash of its text. Rows that
#: agree in both are copies and always get the same result, so repeated ids are safe.
ROW_KEY = ["_id", "_text_hash"]

#: Bytes of text that a task turns into NumPy arrays at a time (one longer text goes alone).
SLICE_BYTES = 1 << 20


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY``; a null id or text takes a fixed stand-in so that joins still match."""
    return docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))),
                             "_text_hash": F.xxhash64(F.coalesce(F.col("text"), F.lit("")))})


def quoted(name: str) -> str:
    """A column name as Spark reads it literally, dots and back-quotes included."""
    return "`" + name.replace("`", "``") + "`"


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in the struct ``_others``, where their names clash with nothing."""
    names = {c.lower() for c in used}
    others = [quoted(c) for c in df.columns if c.lower() not in names]
    return df.select(*used, *([F.struct(*others).alias("_others")] if others else []))


def put_back(df: DataFrame) -> DataFrame:
    """Undo ``set_aside``. Of two columns with one name, the one that was added since stays."""
    if "_others" not in df.columns:
        return df
    others, rest = df.schema["_others"].dataType.names, df.drop("_others").columns
    taken = {c.lower() for c in rest}
    return df.select(*rest, *[F.col("_others").getField(c).alias(c) for c in others if c.lower() not in taken])


def schema_with(df: DataFrame, **columns: str) -> StructType:
    """The schema of ``df`` followed by more columns, given as ``name="type"``."""
    return StructType([*df.schema.fields, *DataType.fromDDL(", ".join(f"{n} {k}" for n, k in columns.items())).fields])


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Branches that follow read the files instead of computing ``df`` again, and
    a lost executor costs only the tasks it was running.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of ``column``, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]
