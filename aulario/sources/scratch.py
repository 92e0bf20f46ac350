"""Intermediate results persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aulario.sources.filesystem import FileSystem, exact_pattern

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aulario-"))
    return spark.sparkContext.getCheckpointDir()


class ScratchFolder:
    """A temporary folder in the checkpoint directory, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession):
        checkpoint_dir = get_checkpoint_dir(spark)
        self._files = FileSystem(spark, checkpoint_dir)
        self.path = self._files.new_path(checkpoint_dir, prefix="aulario-")
        self._files.make_folder(self.path)
        self._files.remove_at_exit(self.path)

    def discard(self) -> None:
        """Delete the folder immediately. Its contents cannot be read afterwards."""
        self._files.remove(self.path)


class Snapshot(ScratchFolder):
    """A DataFrame materialized as Parquet and read back via ``spark`` (default: its own session).

    This truncates lineage in iterative jobs, freezes non-deterministic values, and gives Spark
    accurate size statistics for choosing a join strategy.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        rows: DataFrame,
        spark: SparkSession | None = None,
        options: Mapping[str, int | bool] | None = None,
    ):
        spark = spark or rows.sparkSession
        super().__init__(spark)
        rows.write.options(**(options or {})).parquet(f"{self.path}/rows")
        self.rows = spark.read.schema(rows.schema).parquet(
            exact_pattern(f"{self.path}/rows")
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Return a DataFrame backed by a snapshot that lasts until the application exits."""
    return Snapshot(rows).rows
