"""Weekly exception-message counts from the ledger read as a stream, late rows included.

A streaming aggregation keeps one count per (week, code) in the state store.
No watermark is set, so a row for an old week is never dropped: it updates
that week's count whenever it arrives.  The state grows with the number of
weeks and codes, not with the number of rows.  Each micro-batch emits only the
changed groups, which are merged into the stored table version of that batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockcover.functions.schema import conform
from stockcover.streaming.batches import batch_path, committed_batches, latest_before, write_batch
from stockcover.streaming.coverage_updates import LEDGER_ROW_DDL

COUNTS_DDL = "week_start date, exception_code string, messages bigint"


def weekly_counts(rows: DataFrame) -> DataFrame:
    """Messages per week (starting Monday) and exception code; works on a stream or a table."""
    dated = rows.where(F.col("exception_code").isNotNull() & F.col("mrp_date").isNotNull())
    return dated.groupBy(F.date_trunc("week", "mrp_date").cast("date").alias("week_start"), "exception_code") \
        .agg(F.count(F.lit(1)).alias("messages"))


@dataclass
class WeeklyExceptions:
    spark: SparkSession
    root: str

    def _merge(self, changed: DataFrame, batch_id: int) -> None:
        previous = latest_before(self.spark, self.root, batch_id)
        changed = conform(changed, COUNTS_DDL)
        if previous is None:
            merged = changed
        else:
            old = self.spark.read.schema(COUNTS_DDL).parquet(previous)
            merged = old.join(changed, ["week_start", "exception_code"], "left_anti").unionByName(changed)
        write_batch(merged, self.root, batch_id)

    def start(self, source_dir: str, checkpoint: str, files_per_batch: int = 1,
              available_now: bool = True) -> StreamingQuery:
        stream = (self.spark.readStream.schema(LEDGER_ROW_DDL)
                  .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
        writer = weekly_counts(stream).writeStream.outputMode("update").foreachBatch(self._merge) \
            .option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def counts(self, catalog: DataFrame) -> DataFrame:
        """Current counts with each code's selection group from ``catalog``."""
        ids = committed_batches(self.spark, self.root)
        if not ids:
            table = self.spark.createDataFrame([], COUNTS_DDL)
        else:
            table = self.spark.read.schema(COUNTS_DDL).parquet(batch_path(self.root, ids[-1]))
        out = table.join(catalog.select("exception_code", "selection_group"), "exception_code", "left")
        return conform(out, "week_start date, exception_code string, selection_group int, messages bigint")
