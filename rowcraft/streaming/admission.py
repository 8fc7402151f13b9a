"""The per-project cap applied continuously to a stream of requests.

Requests are judged on arrival (received_at, then request_id) against the
project's total: the ledger snapshot taken at start plus everything accepted
earlier in the stream.  The totals live in ``applyInPandasWithState`` state
and never expire, since the cap covers all history.

State is keyed by a fixed hash bucket of the project rather than by the
project itself: each bucket's state holds the sorted project ids it has seen
and their totals.  A micro-batch then costs at most ``state_buckets`` group
calls instead of one per project touched, which is what dominates a
per-project keying (each group call carries a fixed Python-side cost).  A
bucket's state grows with the projects hashed to it, so choose the bucket
count so that projects / buckets stays in the low thousands; it is fixed for
the life of a checkpoint.  Requests with no project never accumulate; they
are spread over the buckets by request id and never touch the state.

The ledger snapshot's per-project totals are written once into the state
folder at first start and reused on every restart, so a restart judges new
projects against the same snapshot.

Each micro-batch first records its decisions under ``state/decisions``, then
numbers the accepted ones for the audit log, then appends ledger and audit
rows; every step is keyed by the batch id, so a replayed batch rewrites the
same output and decides nothing twice (the state store itself is restored to
the previous batch's version on replay).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowcraft.functions import whole_seconds
from rowcraft.operators.admission import DEFAULT_CAP, REJECTION_MESSAGE, opening_totals
from rowcraft.operators.sequence import assign_sequence_ids
from rowcraft.plans.ingest import AUDIT_COLUMNS, LEDGER_COLUMNS, REQUEST_COLUMNS, last_audit_id
from rowcraft.session import ship_python_code
from rowcraft.sources import SCHEMAS, read_table_stream
from rowcraft.sources.sinks import (
    append_batch,
    batch_folder,
    is_committed,
    latest_batch_before,
    path_exists,
    start_from,
)
from rowcraft.streaming.common import bucket_of, run_stream

ARRIVAL_ORDER = ["received_at", "request_id"]

_DECIDED = T.StructType(SCHEMAS["assignment_requests"].fields
                        + [T.StructField("accepted", T.BooleanType())])
_STATE = T.StructType([T.StructField("projects", T.ArrayType(T.IntegerType())),
                       T.StructField("totals", T.ArrayType(T.LongType()))])
_STATE_BUCKET = "_state_bucket"
STATE_BUCKETS = 1024


def _missing(value) -> bool:
    """NULL ints arrive in pandas as None or NaN."""
    return value is None or value != value


def _judge(cap: int):
    columns = [f.name for f in SCHEMAS["assignment_requests"].fields]

    def judge(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [c for c in chunks if len(c)]
        if not frames:
            return
        rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        if len(rows) > 1:
            order = np.lexsort((rows["request_id"].to_numpy(), rows["received_at"].to_numpy()))
            rows = rows.take(order)
        totals: dict[int, int] = {}
        if state.exists:
            projects, stored = state.get
            totals = dict(zip(projects, stored))
        verdicts = np.ones(len(rows), dtype=bool)
        touched = False
        for i, (project, hours, opening) in enumerate(zip(rows["project_id"].tolist(), rows["hours"].tolist(),
                                                          rows["_opening"].tolist())):
            if _missing(project):
                verdicts[i] = _missing(hours) or hours <= cap
                continue
            project = int(project)
            total = totals.get(project)
            if total is None:
                total = 0 if _missing(opening) else int(opening)
                totals[project] = total
                touched = True
            if _missing(hours):
                continue
            if total + hours <= cap:
                totals[project] = total + int(hours)
                touched = True
            else:
                verdicts[i] = False
        if touched:
            projects = sorted(totals)
            state.update((projects, [totals[p] for p in projects]))
        yield rows[columns].assign(accepted=verdicts)
    return judge


def seed_totals(spark: SparkSession, ledger_snapshot: DataFrame, state_dir: str) -> DataFrame:
    """Per-project totals of the ledger snapshot, written once into the state folder."""
    folder = f"{state_dir.rstrip('/')}/opening"
    if not is_committed(folder):
        opening_totals(ledger_snapshot).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def seed_last_audit_id(spark: SparkSession, audit: DataFrame, state_dir: str) -> int:
    """The audit log's last id when the stream first started, written once into the state folder."""
    folder = f"{state_dir.rstrip('/')}/first_end"
    if not is_committed(folder):
        audit.agg(F.coalesce(F.max("audit_id"), F.lit(0)).alias("last_audit_id")).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).first()["last_audit_id"]


def decide_stream(requests: DataFrame, opening: DataFrame, cap: int = DEFAULT_CAP,
                  state_buckets: int = STATE_BUCKETS) -> DataFrame:
    """Streaming verdicts: request columns plus ``accepted``.

    ``opening`` holds one row per project (``project_id``, ``_opening``), as
    written by ``seed_totals``.
    """
    ship_python_code()
    bucket = F.when(F.col("project_id").isNull(), bucket_of("request_id", buckets=state_buckets)) \
        .otherwise(bucket_of("project_id", buckets=state_buckets))
    keyed = requests.join(opening, "project_id", "left").withColumn(_STATE_BUCKET, bucket)
    return keyed.groupBy(_STATE_BUCKET).applyInPandasWithState(
        _judge(cap), _DECIDED, _STATE, "append", GroupStateTimeout.NoTimeout)


def stream_admissions(spark: SparkSession, source: str, ledger_snapshot: DataFrame, audit: DataFrame,
                      ledger_target: str, audit_target: str, state_dir: str, checkpoint: str,
                      cap: int = DEFAULT_CAP, message: str = REJECTION_MESSAGE,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      state_buckets: int = STATE_BUCKETS):
    """Run the capped admission over the request files arriving in ``source``."""
    decisions_root = f"{state_dir.rstrip('/')}/decisions"
    audited_root = f"{state_dir.rstrip('/')}/audited"
    ends_root = f"{state_dir.rstrip('/')}/ends"
    start_from(ledger_snapshot.select(*LEDGER_COLUMNS), ledger_target)
    start_from(audit.select(*AUDIT_COLUMNS), audit_target)
    base_audit_id = seed_last_audit_id(spark, audit, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decided_dir = batch_folder(decisions_root, batch_id)
        if is_committed(decided_dir):
            # A replayed batch: its decisions are recorded already, but the batch must still
            # be consumed so the state store commits this batch's version.
            batch.write.format("noop").mode("overwrite").save()
        else:
            (batch.withColumn("message", F.when(~F.col("accepted"), F.lit(message)))
             .write.mode("overwrite").parquet(decided_dir))
        decided = spark.read.parquet(decided_dir)
        audited_dir = batch_folder(audited_root, batch_id)
        prev = latest_batch_before(ends_root, batch_id)
        start = base_audit_id if prev is None else \
            spark.read.parquet(batch_folder(ends_root, prev)).first()["last_audit_id"]
        if not is_committed(audited_dir):
            numbered = assign_sequence_ids(decided.filter(F.col("accepted")), ARRIVAL_ORDER, "audit_id",
                                           start=start)
            numbered.select("audit_id", *LEDGER_COLUMNS, "requested_at").write.mode("overwrite").parquet(
                audited_dir)
        audited = spark.read.parquet(audited_dir)
        append_batch(audited.select(*LEDGER_COLUMNS), ledger_target, batch_id)
        append_batch(audited.select("audit_id", *LEDGER_COLUMNS,
                                    whole_seconds("requested_at").alias("assigned_at")),
                     audit_target, batch_id)
        # greatest() skips NULL, so a batch that accepts nothing keeps the previous end.
        end = audited.agg(F.greatest(F.max("audit_id"), F.lit(start).cast("long")).alias("last_audit_id"))
        append_batch(end, ends_root, batch_id)

    opening = seed_totals(spark, ledger_snapshot, state_dir)
    stream = decide_stream(read_table_stream(spark, source, "assignment_requests", max_files_per_trigger),
                           opening, cap, state_buckets)
    return run_stream(stream, handle, checkpoint, available_now)


def read_stream_decisions(spark: SparkSession, state_dir: str) -> DataFrame:
    """All decisions recorded so far: request columns, accepted and message."""
    root = f"{state_dir.rstrip('/')}/decisions"
    if not path_exists(root):
        schema = T.StructType(_DECIDED.fields + [T.StructField("message", T.StringType())])
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).select(*REQUEST_COLUMNS, "accepted", "message")
