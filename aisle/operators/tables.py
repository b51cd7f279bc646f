"""Table sinks on plain Parquet: counted writes and keyed (upsert) tables.

Plain Parquet has no MERGE, and a job cannot overwrite the folder it reads.
A keyed table is therefore a folder of appended parts; a part replaces
earlier rows of its keys, decided by an order column stored with the rows,
and the current table resolves the parts on read with one ``max_by`` per
key (partial aggregation, then one shuffle). Appending a part twice changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class KeyedTable:
    """A Parquet table keyed by ``key``; the row with the greatest ``order`` value per key wins."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order

    def create_if_absent(self, schema) -> None:
        """Create the table (an empty part with the schema) unless it exists."""
        if not path_exists(self.spark, self.path):
            self.spark.createDataFrame([], schema).write.parquet(f"{self.path}/part={uuid.uuid4().hex}")

    def append(self, rows: DataFrame) -> int:
        """Append rows as a new part; returns the number of rows written."""
        return write_counted(rows, f"{self.path}/part={uuid.uuid4().hex}")

    def current(self) -> DataFrame:
        """One row per key: the stored row with the greatest order value."""
        parts = self.spark.read.parquet(self.path).drop("part")
        cols = [c for c in parts.columns if c != self.key]
        latest = parts.groupBy(self.key).agg(
            F.max_by(F.struct(*cols), F.struct(*self.order)).alias("_row"))
        return latest.select(self.key, *[F.col(f"_row.{c}").alias(c) for c in cols])


PRODUCTS_DDL = ("doc_no BIGINT, item_id STRING, brand STRING, item_name STRING, item_keywords STRING, "
                "bullet_point STRING, product_description STRING")
VECTORS_DDL = "namespace STRING, item_id STRING, embedding ARRAY<FLOAT>, item_name STRING"


# Buckets of the declared tables; joins by item_id then need no shuffle of either.
TABLE_BUCKETS = 32


def declare_index_tables(spark: SparkSession, database: str, location: str, dimension: int = 384,
                         metric: str = "cosine", buckets: int = TABLE_BUCKETS) -> None:
    """Declare ``products`` and ``vectors`` in ``database``, each only if absent.

    Both are bucketed and sorted by item_id. The vector table keeps its dimension and
    similarity metric as table properties. ``location`` is used for a new database only.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    layout = f"CLUSTERED BY (item_id) SORTED BY (item_id) INTO {int(buckets)} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.products ({PRODUCTS_DDL}) USING parquet {layout}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.vectors ({VECTORS_DDL}) USING parquet {layout} "
              f"TBLPROPERTIES ('dimension' = '{int(dimension)}', 'metric' = '{metric}')")


def load_bucketed(rows: DataFrame, table: str, buckets: int = TABLE_BUCKETS) -> None:
    """Replace the rows of a table bucketed by item_id, one file per bucket."""
    columns = rows.sparkSession.table(table).columns
    rows.select(*columns).repartition(buckets, "item_id").write.insertInto(table, overwrite=True)


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """A table property of a catalog table, or None."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    return next((r.value for r in rows if r.key == key), None)
