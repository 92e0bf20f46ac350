"""Stateful running sums and the small aggregate tables incrementally updated from them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from aulario.sources.partitioning import get_school_partitioning
from aulario.sources.scratch import Snapshot
from aulario.sources.warehouse import Change, Warehouse
from aulario.streaming.sink import TableStream


def create_running_sum_stream(
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    batch_handler: Callable[[Change, DataFrame, int], None],
) -> TableStream:
    """Create a stream that sums non-key columns per key and passes updates to ``batch_handler``.

    The handler receives each current sum along with its pre-batch value in ``<column>_before``,
    so it can detect new keys and retract old values without a lookup. Spark's state store emits
    only the updated sums, so the input rows are unioned with them and subtracted to recover the
    previous values.
    """
    measures = [column for column in df.columns if column not in keys]
    sums = df.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    signed_df = sums.withColumn("_sign", lit(1)).unionByName(
        df.withColumn("_sign", lit(-1))
    )

    def process_batch(txn: Change, batch_df: DataFrame, batch_id: int) -> None:
        sign = col("_sign")
        updated_sums = batch_df.groupBy(*keys).agg(
            *(
                F.sum(when(sign == 1, col(measure))).alias(measure)
                for measure in measures
            ),
            *(
                F.sum(sign * col(measure)).alias(f"{measure}_before")
                for measure in measures
            ),
        )
        # Read back through the caller's session, where adaptive query execution is enabled.
        snapshot = Snapshot(updated_sums, warehouse.spark)
        batch_handler(txn, snapshot.rows, batch_id)
        snapshot.discard()

    return TableStream(name, signed_df, warehouse, process_batch)


@dataclass(frozen=True)
class TotalsTable:
    """A small table of running totals, updated with the deltas from each micro-batch."""

    name: str
    key_columns: str
    measures: Sequence[str]

    def create(self, warehouse: Warehouse) -> None:
        """Create the table if it does not exist, so that it can be read before the first batch."""
        schema_ddl = ", ".join(
            [self.key_columns, *(f"{name} bigint" for name in self.measures)]
        )
        with warehouse.change() as txn:
            txn.create(self.name, StructType.fromDDL(schema_ddl), exist_ok=True)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current totals."""
        return warehouse.read(self.name)

    def add(self, txn: Change, deltas: DataFrame) -> None:
        """Add ``deltas``, which may be negative, to the stored totals for their keys."""
        existing_df = txn.read(self.name)
        combined_df = existing_df.union(deltas.select(existing_df.columns))
        sum_exprs = (F.sum(name).alias(name) for name in self.measures)
        keys = [name for name in existing_df.columns if name not in self.measures]
        txn.replace(self.name, combined_df.groupBy(*keys).agg(*sum_exprs))


def create_school_table(warehouse: Warehouse, table: str, schema_ddl: str) -> None:
    """Create a table sharded by school, if absent. A batch rewrites only the affected shards."""
    with warehouse.change() as txn:
        txn.create(
            table,
            StructType.fromDDL(schema_ddl),
            get_school_partitioning(warehouse.spark),
            exist_ok=True,
        )
