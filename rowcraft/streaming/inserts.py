"""Multi-row insert statements applied to the ledger as they arrive.

Statements cannot be keyed by project (one statement may touch several), so
the running project totals are kept as tables in the state folder instead of
per-key state: ``totals/batch_id=<b>`` holds every project's total after
batch b (one row per project), and ``ends/batch_id=<b>`` the last audit id
after it.  Each micro-batch starts from the previous batch's two tables (the
first one from what ledger and audit log held when the stream was first
started, which is stored then and never read again), so its cost grows
with the number of projects, never with the stream's history.  It settles
its own statements with the same fixed-point operator as the batch job and
records verdicts, inserted rows (numbered for the audit log), the ledger and
audit appends and the new totals under its batch id; each step is skipped on
replay once recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.functions import whole_seconds
from rowcraft.operators.admission import DEFAULT_CAP, REJECTION_MESSAGE
from rowcraft.operators.sequence import assign_sequence_ids
from rowcraft.operators.statements import decide_statements
from rowcraft.plans.ingest import AUDIT_COLUMNS, LEDGER_COLUMNS
from rowcraft.sources import read_table_stream
from rowcraft.sources.sinks import (
    append_batch,
    batch_folder,
    is_committed,
    latest_batch_before,
    start_from,
)
from rowcraft.streaming.admission import seed_last_audit_id, seed_totals
from rowcraft.streaming.common import run_stream

STATEMENT_COLUMNS = ["statement_id", "submitted_at", "row_count", "accepted", "failed_row_no", "message"]


def stream_statements(spark: SparkSession, source: str, ledger_snapshot: DataFrame, audit: DataFrame,
                      ledger_target: str, audit_target: str, state_dir: str, checkpoint: str,
                      cap: int = DEFAULT_CAP, message: str = REJECTION_MESSAGE,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Run the guarded insert over statement files arriving in ``source``."""
    root = state_dir.rstrip("/")
    start_from(ledger_snapshot.select(*LEDGER_COLUMNS), ledger_target)
    start_from(audit.select(*AUDIT_COLUMNS), audit_target)
    first_totals, first_end = seed_totals(spark, ledger_snapshot, root), seed_last_audit_id(spark, audit, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows_dir = batch_folder(f"{root}/rows", batch_id)
        if not is_committed(rows_dir):
            batch.write.mode("overwrite").parquet(rows_dir)
        rows = spark.read.parquet(rows_dir)

        prev = latest_batch_before(f"{root}/totals", batch_id)
        if prev is None:
            opening, start = first_totals, first_end
        else:
            opening = spark.read.parquet(batch_folder(f"{root}/totals", prev))
            start = spark.read.parquet(batch_folder(f"{root}/ends", prev)).first()["last_audit_id"]

        verdict_dir = batch_folder(f"{root}/statements", batch_id)
        if not is_committed(verdict_dir):
            decide_statements(rows, opening, cap, message).write.mode("overwrite").parquet(verdict_dir)
        statements = spark.read.parquet(verdict_dir)

        inserted_dir = batch_folder(f"{root}/inserted", batch_id)
        if not is_committed(inserted_dir):
            accepted = statements.filter(F.col("accepted")).select(
                "statement_id", F.col("submitted_at").alias("_stmt_at"))
            inserted = rows.join(accepted, "statement_id")
            numbered = assign_sequence_ids(inserted, ["_stmt_at", "statement_id", "row_no"], "audit_id",
                                           start=start)
            numbered.drop("_stmt_at").write.mode("overwrite").parquet(inserted_dir)
        inserted = spark.read.parquet(inserted_dir)
        append_batch(inserted.select(*LEDGER_COLUMNS), ledger_target, batch_id)
        append_batch(inserted.select("audit_id", *LEDGER_COLUMNS,
                                     whole_seconds("submitted_at").alias("assigned_at")),
                     audit_target, batch_id)
        added = (inserted.filter(F.col("project_id").isNotNull()).groupBy("project_id")
                 .agg(F.coalesce(F.sum("hours"), F.lit(0)).cast("long").alias("_opening")))
        append_batch(opening.unionByName(added).groupBy("project_id").agg(F.sum("_opening").alias("_opening")),
                     f"{root}/totals", batch_id)
        # greatest() skips NULL, so a batch that inserts nothing keeps the previous end.
        ends = inserted.agg(F.greatest(F.max("audit_id"), F.lit(start).cast("long")).alias("last_audit_id"))
        append_batch(ends, f"{root}/ends", batch_id)

    stream = read_table_stream(spark, source, "assignment_inserts", max_files_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)


def read_statement_verdicts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All statement verdicts recorded so far."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/statements").select(*STATEMENT_COLUMNS)
