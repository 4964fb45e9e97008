"""Streaming ingest of planning report files into the ledger, with balance alerts.

Report files land in a folder as Parquet files of ``(file_name, line_no, line)``
rows, one file per report file, in report order.  Each micro-batch parses its
lines, numbers every material's rows after the ones already stored and carries
the scenario-0 running balance on from earlier files, so a material that
continues into the next file keeps its numbering and balance.

Per-material progress - the last ``seq`` and the running balance - is kept as a
small state table (one row per material) written next to each batch's output.
All outputs are keyed by batch id, so a batch re-run after a failure replaces
its own partial output; together with the stream checkpoint this gives
exactly-once results across restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockcover.functions.schema import conform
from stockcover.operators.scan import bucket_of, running_totals
from stockcover.plans import audit
from stockcover.plans.ledger import DEFAULT_CHUNK_WIDTH, LEDGER_DDL
from stockcover.plans.report_ledger import parsed_rows
from stockcover.plans.scope import with_counted
from stockcover.streaming.batches import batch_path, latest_before, read_batches, write_batch

LINES_SCHEMA = "file_name string, line_no int, line string"
STATE_DDL = "material string, last_seq int, balance_0 decimal(38,6)"
# Ledger rows are stored with their running balance, from which the alerts are found.
BALANCED_DDL = f"{LEDGER_DDL}, balance_0 decimal(30,6)"


@dataclass
class ReportIngest:
    """Incremental report ingest writing under ``root``: ``ledger/``, ``alerts/`` and ``state/``."""

    spark: SparkSession
    root: str
    chunk_width: int = DEFAULT_CHUNK_WIDTH

    @property
    def ledger_root(self) -> str:
        return f"{self.root}/ledger"

    @property
    def alerts_root(self) -> str:
        return f"{self.root}/alerts"

    @property
    def state_root(self) -> str:
        return f"{self.root}/state"

    def _previous_state(self, batch_id: int) -> DataFrame:
        path = latest_before(self.spark, self.state_root, batch_id)
        if path is None:
            return self.spark.createDataFrame([], STATE_DDL)
        return self.spark.read.schema(STATE_DDL).parquet(path)

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Parse one micro-batch of report lines and append its ledger rows and alerts."""
        new = with_counted(parsed_rows(lines).drop("line")).withColumns({
            "_new": F.lit(True), "_rows": F.lit(1), "_amount": F.when(F.col("counted"), F.col("qty"))})
        # What earlier batches left of a material stands before its new rows as one row, so that numbers and
        # balances run on without a join of all rows.
        earlier = self._previous_state(batch_id).select(
            "material", F.lit(False).alias("_new"), F.col("last_seq").alias("_rows"), F.col("balance_0").alias("_amount"))
        rows = new.unionByName(earlier, allowMissingColumns=True).persist()
        try:
            chunk = F.struct("_new", "file_name", bucket_of(F.col("line_no"), self.chunk_width))
            ledger = running_totals(rows, ["material"], ["_new", "file_name", "line_no"], chunk,
                                    sums={"seq": F.col("_rows"), "balance_0": F.col("_amount")}).where("_new")
            write_batch(conform(ledger, BALANCED_DDL), self.ledger_root, batch_id)
            written = self.spark.read.schema(BALANCED_DDL).parquet(batch_path(self.ledger_root, batch_id))
            alerts = audit.mismatches(with_counted(written).where("counted"))
            write_batch(conform(alerts, audit.MISMATCH_DDL), self.alerts_root, batch_id)
            self.save_progress(rows.groupBy("material").agg(F.sum("_rows").alias("last_seq"), F.sum("_amount").alias("balance_0")), batch_id)
        finally:
            rows.unpersist()

    def save_progress(self, state: DataFrame, batch_id: int) -> None:
        """Store how far every material has come; the last write of a batch."""
        write_batch(conform(state, STATE_DDL), self.state_root, batch_id)

    def start(self, source_dir: str, checkpoint: str, files_per_batch: int = 1,
              available_now: bool = True, handler=None) -> StreamingQuery:
        """Start the stream over report files landing in ``source_dir``.

        ``files_per_batch`` bounds each micro-batch; with one file per batch a
        report file is always processed whole.  ``handler`` replaces
        :meth:`process_batch` (for instrumentation); it receives the same
        arguments.
        """
        stream = (self.spark.readStream.schema(LINES_SCHEMA)
                  .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
        writer = stream.writeStream.foreachBatch(handler or self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def ledger(self) -> DataFrame:
        """The ledger built so far, in the ledger's columns."""
        return conform(read_batches(self.spark, self.ledger_root, LEDGER_DDL), LEDGER_DDL)

    def alerts(self) -> DataFrame:
        """Every balance mismatch raised so far, each once."""
        return conform(read_batches(self.spark, self.alerts_root, audit.MISMATCH_DDL), audit.MISMATCH_DDL)


