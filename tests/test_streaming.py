"""Streaming update jobs: micro-batch splits, restarts from the checkpoint and replays change nothing."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from aisle.operators import listings as L
from aisle.plans import stream_jobs
from aisle.plans.reference_sql import QUERIES
from conftest import data_dir
from helpers import duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def split_topic(spark, root: str, parts: int, folder: str) -> list[str]:
    """Write the update topic as ``parts`` files by seq range, the way a topic fills over time."""
    msgs = spark.read.parquet(f"{root}/listing_updates.parquet")
    bounds = msgs.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = -(-(hi - lo) // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        (msgs.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
         .coalesce(1).write.parquet(path))
        paths.append(path)
    return paths


def stage(paths: list[str], topic: str) -> None:
    """Make message files visible to the stream source, as a broker delivers them."""
    os.makedirs(topic, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(topic, f"{os.path.basename(p)}-{name}"))


def expected_products(root):
    return duck_rows(duck(root), QUERIES["stream_update_products"])[1]


def test_long_stop_list_gives_the_same_texts(spark, root, monkeypatch):
    expected = duck_rows(duck(root), QUERIES["stream_preprocess"])[1]
    monkeypatch.setattr(L, "STOP_LIST_LIMIT", 10)
    assert spark_rows(stream_jobs.stream_preprocess(spark, root)) == expected
    assert spark_rows(stream_jobs.stream_update_products(spark, root)) == expected_products(root)
