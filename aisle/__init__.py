"""Product-catalog retrieval on Spark.

Flattens multilingual product listings into an English product table, builds a
BM25 inverted index and a vector store from it, answers whole tables of queries
with full-text, vector and fused (reciprocal rank fusion) retrieval, and keeps
everything current from a stream of keyed listing updates.

Modules:

* ``aisle.sources``   -- table, listing-shard and update-stream readers
* ``aisle.functions`` -- column expressions (locale selection, tokenizers, strip)
* ``aisle.operators`` -- DataFrame -> DataFrame building blocks
* ``aisle.plans``     -- end-to-end jobs over a folder of tables
* ``aisle.streaming`` -- Structured Streaming update jobs
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Arrow and pandas kernels are defined in this package; pickling them by
    value means executors need only pyspark, numpy and pyarrow, not an
    installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
