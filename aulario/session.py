"""SparkSession factory and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from aulario.sources.partitioning import MAX_OPEN_FILES, MAX_OPEN_FILES_CONF_KEY

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Tables can be heavily skewed towards one school; AQE splits the skewed join partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Concurrent file writers avoid a sort when writing to a small number of partitions.
    MAX_OPEN_FILES_CONF_KEY: str(MAX_OPEN_FILES),
    # Grouping by publisher or subject yields hundreds of sketches. Above this threshold, Spark
    # falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Iterations and micro-batches rerun the same plans and can reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site triples the cost of building each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streams never drop late rows, so their state is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. The master and ``spark.checkpoint.dir`` are left to the cluster."""
    conf = DEFAULT_SPARK_CONF | dict(overrides or {})
    return SparkSession.builder.appName("aulario").config(map=conf).getOrCreate()
