"""Removal of lines that an earlier document already holds, with an index that grows batch by batch.

The index is a set of sorted runs of line hashes, each with the document that
held the line first. A new batch is merge-anti-joined with the runs, and what
is left becomes a run of level 0. When a level holds ``fan_out`` runs they are
merged into one of the next level, so n batches leave about log(n) runs.

A line's key is the line without white space at its ends, A-Z lower-cased. Only
keys of ``min_chars`` code points or more are de-duplicated. The first holder
of a line keeps all its copies of it; later documents lose all of theirs.

Rows: null or empty text is one empty line. Rows that share an id count as one
document; a null id counts as an id of its own that comes first. All columns are
kept; result columns replace those of the same name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.rows import ROW_KEY, put_back, schema_with, set_aside, text_slices, texts, with_row_key, written
from aisle.session import new_run_dir

MIN_CHARS = 10
FAN_OUT = 3
BATCHES = 4

_RUN = "key_high long, key_low long, owner long"


class LineIndex:
    """Levelled runs of line keys under ``path``; the same path opens the same index again."""

    def __init__(self, spark: SparkSession, path: str, fan_out: int = FAN_OUT) -> None:
        self.spark, self.path, self.fan_out = spark, path.rstrip("/"), fan_out
        self._manifest = f"{self.path}/manifest"
        files = spark._jvm.org.apache.hadoop.fs.Path(self._manifest)
        self.version, self.runs = 0, []
        if files.getFileSystem(spark._jsc.hadoopConfiguration()).exists(files):
            listed = spark.read.parquet(self._manifest)
            rows = listed.join(listed.agg(F.max("version").alias("version")), "version").collect()
            self.version, self.runs = rows[0]["version"], sorted((r["level"], r["run"]) for r in rows)

    def entries(self, runs: list[tuple[int, str]] | None = None) -> DataFrame:
        """(key_high, key_low, owner) of all runs; no key is in two of them."""
        runs = self.runs if runs is None else runs
        if not runs:
            return self.spark.createDataFrame([], _RUN)
        return self.spark.read.schema(_RUN).parquet(*[f"{self.path}/{run}" for _, run in runs])

    def _write(self, level: int, entries: DataFrame) -> tuple[int, str]:
        run = f"level_{level}/{uuid.uuid4().hex}"
        (entries.repartitionByRange("key_high", "key_low").sortWithinPartitions("key_high", "key_low")
         .write.parquet(f"{self.path}/{run}"))
        return level, run

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (key_high, key_low, _id); keys the index holds stay with their owner."""
        first = lines.groupBy("key_high", "key_low").agg(F.min("_id").alias("owner"))
        if self.runs:
            first = first.join(self.entries().hint("merge"), ["key_high", "key_low"], "left_anti")
        self.runs.append(self._write(0, first))
        level = 0
        while len(full := [r for r in self.runs if r[0] == level]) >= self.fan_out:
            merged = self._write(level + 1, self.entries(full))
            self.runs = [r for r in self.runs if r[0] != level] + [merged]
            level += 1
        self.version += 1
        (self.spark.createDataFrame([(self.version, *r) for r in self.runs], "version int, level int, run string")
         .coalesce(1).write.mode("append").parquet(self._manifest))


def _line_keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            row, number, digests = [], [], []
            for i, text in enumerate(texts(part)):
                for k, line in enumerate(text.split(b"\n")):
                    key = line.strip().lower()  # bytes: only ASCII white space and letters
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        row.append(i)
                        number.append(k)
                        digests.append(xxhash.xxh3_128_digest(key))
            keys = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            picked = part.select(ROW_KEY).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*picked.columns, pa.array(number, pa.int32()), pa.array(keys[:, 0]), pa.array(keys[:, 1])],
                [*ROW_KEY, "line", "key_high", "key_low"])
    return run


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        kept, total, dropped = [], [], []
        for text, gone in zip(texts(part), part.column("_gone").to_pylist()):
            lines = text.split(b"\n")
            total.append(len(lines))
            dropped.append(len(gone or ()))
            if gone:
                gone = set(gone)
                text = b"\n".join([x for k, x in enumerate(lines) if k not in gone])
            kept.append(text)
        rest = part.drop_columns(["_gone"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
             pa.array(dropped, pa.int64())], [*rest.schema.names, "_kept", "_n_lines", "_n_dropped"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None, batches: int = BATCHES,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped``.

    The documents enter the index in ``batches`` ranges of ascending id, so the
    smallest id that holds a line keeps it. With an ``index`` that earlier calls
    filled, lines known from their documents are dropped here too.
    """
    spark = docs.sparkSession
    keyed = with_row_key(set_aside(docs, "doc_id", "text"))
    index = index or LineIndex(spark, new_run_dir(spark, "line_index"))
    lines = written(keyed.select(*ROW_KEY, "text").mapInArrow(
        _line_keys(min_chars), "_id long, _text_hash long, line int, key_high long, key_low long"), "lines")
    shares = [k / batches for k in range(1, batches)]
    bounds = sorted(set(keyed.approxQuantile("_id", shares, 0.01))) if shares else []
    group = reduce(lambda n, b: n + (F.col("_id") > int(b)).cast("int"), bounds, F.lit(0))
    for k in range(len(bounds) + 1):
        index.add(lines.filter(group == k))
    gone = (lines.join(index.entries(), ["key_high", "key_low"]).filter("owner <> _id")
            .groupBy(*ROW_KEY).agg(F.collect_set("line").alias("_gone")))
    joined = keyed.join(gone, ROW_KEY, "left").drop(*ROW_KEY)
    schema = schema_with(joined.drop("_gone"), _kept="string", _n_lines="long", _n_dropped="long")
    return put_back(joined.mapInArrow(_drop_lines, schema).withColumnsRenamed(
        {"_kept": "kept_text", "_n_lines": "n_lines", "_n_dropped": "n_dropped"}))
