"""Run streaming queries that upsert into keyed tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barweave.session import local_defaults, set_if_unset
from barweave.sources.keyed_table import KeyedTable
from barweave.sources.tables import Table

# Version column for tables of running streaming results: the ID of the micro-batch that wrote the row.
BATCH_ID = "batch_id"
BATCH_ID_COLUMN = {BATCH_ID: "bigint"}

# Late rows are never dropped (no watermark), so state is retained indefinitely and would outgrow the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per micro-batch; defaults to all available files.
        every: processing-time trigger interval, such as '1 minute'; by default the job processes all
            available data and stops, and its next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, table: Table, path: str) -> DataFrame:
        """Read the table's landing folder as a stream."""
        return table.stream(spark, path, self.files_per_batch)

    def maintain(
        self,
        table: KeyedTable,
        stream: DataFrame,
        compute_updates: Callable[[DataFrame, int], DataFrame],
        cache: bool = False,
    ) -> None:
        """Call ``compute_updates`` with each micro-batch and its ID, and upsert the result into the table.

        The checkpoint is stored next to the table, and neither is valid without the other. After a restart
        the last batch may be replayed, which is idempotent if it produces the same rows and versions. Set ``cache``
        to persist batches that are expensive to compute and read more than once.
        """

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            try:
                table.upsert(
                    compute_updates(batch.persist() if cache else batch, batch_id)
                )
            finally:
                batch.unpersist()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{table.path}_checkpoint")
            .trigger(**trigger)
            .foreachBatch(upsert_batch)
        )
        with _state_store_defaults(table.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain_totals(self, table: KeyedTable, totals: DataFrame) -> DataFrame:
        """Keep the table in sync with a streaming aggregate by upserting the groups that each batch changes."""
        self.maintain(table, totals, stamped)
        return table.read().drop(BATCH_ID)


def stamped(rows: DataFrame, batch: int) -> DataFrame:
    """Add the micro-batch ID as the version column."""
    return rows.withColumn(BATCH_ID, lit(batch).cast("long"))


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store and partition count defaults while a query starts, unless the session already sets them."""
    applied_settings = set_if_unset(
        spark, _ROCKSDB_STATE_SETTINGS | local_defaults(spark)
    )
    try:
        yield
    finally:
        for name in applied_settings:
            spark.conf.unset(name)
