import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from rowcraft.plans import cleaning as C
from rowcraft.plans import exploration as X
from rowcraft.sources import SCHEMAS, read_table
from rowcraft.sources.sinks import read_appendable
from rowcraft.streaming.admission import read_stream_decisions, stream_admissions
from rowcraft.streaming.cleaning import keep_sales_clean, read_clean_sales
from rowcraft.streaming.coverage import keep_coverage_current, read_coverage
from rowcraft.streaming.inserts import read_statement_verdicts, stream_statements
from tests import brute_force
from tests.support import data_dir, normalized

BASE = data_dir("sf0.001")


def land(df, order_by, folder, chunks, first=None):
    """Write ``df`` as ``chunks`` files in ``order_by`` order into ``folder``, oldest first;
    with ``first`` only the first ``first`` files are placed, the rest returned for later."""
    staging = folder + "_staging"
    df.repartitionByRange(chunks, *order_by).write.parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    os.makedirs(folder, exist_ok=True)
    placed = files if first is None else files[:first]
    rest = [] if first is None else files[first:]
    _place(placed, folder)
    return lambda: _place(rest, folder)


def _place(files, folder):
    base = time.time() - 1000
    for k, f in enumerate(files):
        target = os.path.join(folder, os.path.basename(f))
        os.link(f, target)
        os.utime(target, (base + k + time.time() % 100, base + k + time.time() % 100))
        time.sleep(0.01)


def rows_of(df):
    return normalized(tuple(r) for r in df.collect())


def test_coverage_stream_equals_batch_across_restart(spark, scratch):
    daily = read_table(spark, BASE, "daily_metrics")
    rest = land(daily, ["reported_at"], scratch + "/in", 4, first=2)
    args = (spark, scratch + "/in", scratch + "/received", scratch + "/coverage", scratch + "/ck")
    keep_coverage_current(*args, max_files_per_trigger=1)
    rest()
    keep_coverage_current(*args, max_files_per_trigger=1)
    assert rows_of(read_coverage(spark, scratch + "/coverage")) == rows_of(X.vaccination_coverage(daily))


def _daily(day, location, vaccinations, continent="Europe", reported=0):
    from datetime import date, datetime, timedelta
    return ("XX", continent, location, date(2021, 1, day), 1000, None, None, None, None, vaccinations,
            datetime(2021, 2, 1) + timedelta(hours=reported))


def test_coverage_stream_extends_in_order_rows_and_rebuilds_late_ones(spark, scratch):
    # Made-up rows: in-order batches for Alpha and Beta (NULL doses, tied dates), then
    # a late Alpha row, a row with no continent, and a new location.
    batches = [
        [_daily(1, "Alpha", None), _daily(2, "Alpha", 5), _daily(1, "Beta", 7)],
        [_daily(3, "Alpha", 4), _daily(3, "Alpha", 1, reported=1), _daily(2, "Beta", None)],
        [_daily(2, "Alpha", 10, reported=2), _daily(4, "Beta", 3), _daily(1, "Gamma", 2),
         _daily(5, "Alpha", 1, continent=None)],
        [_daily(6, "Alpha", 2), _daily(5, "Beta", None)],
    ]
    _land_batches(spark, batches, scratch + "/in", scratch)
    keep_coverage_current(spark, scratch + "/in", scratch + "/received", scratch + "/coverage", scratch + "/ck",
                          max_files_per_trigger=1)
    everything = spark.createDataFrame([r for rows in batches for r in rows], SCHEMAS["daily_metrics"])
    assert rows_of(read_coverage(spark, scratch + "/coverage")) == rows_of(X.vaccination_coverage(everything))
    assert os.path.isdir(scratch + "/coverage/_rebuilt")


def _land_batches(spark, batches, folder, staging_root):
    """Write each list of made-up daily rows as one file of ``folder``, oldest first."""
    os.makedirs(folder)
    base = time.time() - 1000
    for k, rows in enumerate(batches):
        staging = f"{staging_root}/staging{k}"
        spark.createDataFrame(rows, SCHEMAS["daily_metrics"]).coalesce(1).write.parquet(staging)
        (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
        target = os.path.join(folder, f"batch{k}.parquet")
        os.link(part, target)
        os.utime(target, (base + k, base + k))


def test_coverage_stream_on_random_arrivals_equals_batch(spark, scratch):
    import random

    rng = random.Random(7)
    locations = [f"Place{i}" for i in range(12)]
    rows = []
    for n in range(400):  # made-up rows: repeated dates, NULL doses, some without a continent
        rows.append(_daily(rng.randint(1, 28), rng.choice(locations), rng.choice([None, 0, 1, 5, 20]),
                           continent=rng.choice(["Asia", "Asia", "Asia", None]), reported=n))
    rows.sort(key=lambda r: r[3])  # mostly in date order ...
    for _ in range(40):  # ... with some rows moved later, arriving late
        i, j = rng.randrange(len(rows)), rng.randrange(len(rows))
        rows[i], rows[j] = rows[j], rows[i]
    batches = [rows[k:k + 80] for k in range(0, len(rows), 80)]
    _land_batches(spark, batches, scratch + "/in", scratch)
    keep_coverage_current(spark, scratch + "/in", scratch + "/received", scratch + "/coverage", scratch + "/ck",
                          max_files_per_trigger=1)
    everything = spark.createDataFrame(rows, SCHEMAS["daily_metrics"])
    assert rows_of(read_coverage(spark, scratch + "/coverage")) == rows_of(X.vaccination_coverage(everything))


def test_clean_stream_equals_batch_clean(spark, scratch):
    sales = read_table(spark, BASE, "property_sales")
    rest = land(sales, [F.xxhash64("unique_id")], scratch + "/in", 3, first=1)
    args = (spark, scratch + "/in", scratch + "/received", scratch + "/cleaned", scratch + "/ck")
    keep_sales_clean(*args, max_files_per_trigger=1)
    rest()
    keep_sales_clean(*args, max_files_per_trigger=1)
    got = read_clean_sales(spark, scratch + "/cleaned")
    assert got.columns == C.clean_property_sales(sales).columns
    assert rows_of(got) == rows_of(C.clean_property_sales(sales))


def test_admission_stream_judges_on_arrival_across_restart(spark, scratch):
    requests = read_table(spark, BASE, "assignment_requests")
    ledger = read_table(spark, BASE, "assignments")
    audit = read_table(spark, BASE, "assignment_audit")
    rest = land(requests, ["received_at", "request_id"], scratch + "/in", 3, first=2)

    def run():
        stream_admissions(spark, scratch + "/in", ledger, audit, scratch + "/ledger", scratch + "/audit",
                          scratch + "/state", scratch + "/ck", max_files_per_trigger=1)
    run()
    rest()
    run()
    run()  # nothing new: no batch, nothing added
    got = {r.request_id: r.accepted for r in read_stream_decisions(spark, scratch + "/state").collect()}
    want = brute_force.admit([r.asDict() for r in requests.collect()], [tuple(r) for r in ledger.collect()],
                             lambda r: (r["received_at"], r["request_id"]))
    assert got == want
    accepted = sum(want.values())
    assert read_appendable(spark, scratch + "/ledger", SCHEMAS["assignments"]).count() == ledger.count() + accepted
    new_audit = read_appendable(spark, scratch + "/audit", SCHEMAS["assignment_audit"])
    m = audit.agg(F.max("audit_id")).first()[0]
    assert new_audit.count() == audit.count() + accepted
    assert sorted(r.audit_id for r in new_audit.collect() if r.audit_id > m) == list(range(m + 1, m + 1 + accepted))


def test_admission_stream_verdicts_do_not_depend_on_state_buckets(spark, scratch):
    requests = read_table(spark, BASE, "assignment_requests")
    ledger = read_table(spark, BASE, "assignments")
    audit = read_table(spark, BASE, "assignment_audit")
    land(requests, ["received_at", "request_id"], scratch + "/in", 2)
    want = brute_force.admit([r.asDict() for r in requests.collect()], [tuple(r) for r in ledger.collect()],
                             lambda r: (r["received_at"], r["request_id"]))
    for buckets in (1, 7):
        run = f"{scratch}/b{buckets}"
        stream_admissions(spark, scratch + "/in", ledger, audit, run + "/ledger", run + "/audit",
                          run + "/state", run + "/ck", max_files_per_trigger=1, state_buckets=buckets)
        got = {r.request_id: r.accepted for r in read_stream_decisions(spark, run + "/state").collect()}
        assert got == want


def test_admission_stream_restart_keeps_the_first_snapshot(spark, scratch):
    requests = read_table(spark, BASE, "assignment_requests")
    ledger = read_table(spark, BASE, "assignments")
    audit = read_table(spark, BASE, "assignment_audit")
    rest = land(requests, ["received_at", "request_id"], scratch + "/in", 2, first=1)

    def run(snapshot):
        stream_admissions(spark, scratch + "/in", snapshot, audit, scratch + "/ledger", scratch + "/audit",
                          scratch + "/state", scratch + "/ck", max_files_per_trigger=1)
    run(ledger)
    rest()
    # A different snapshot on restart (every project already at the cap) must not change the opening totals.
    full = requests.select("project_id", F.lit(1).alias("employee_id"), F.lit(100).alias("hours")).distinct()
    run(full)
    got = {r.request_id: r.accepted for r in read_stream_decisions(spark, scratch + "/state").collect()}
    want = brute_force.admit([r.asDict() for r in requests.collect()], [tuple(r) for r in ledger.collect()],
                             lambda r: (r["received_at"], r["request_id"]))
    assert got == want


def _forget_last_commit(checkpoint):
    """Make the query replay its last batch, as after a crash between the sink's
    writes and the checkpoint's commit record."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), "." + os.path.basename(last) + ".crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(os.path.basename(last))


def test_admission_stream_replayed_batch_adds_nothing(spark, scratch):
    requests = read_table(spark, BASE, "assignment_requests")
    ledger = read_table(spark, BASE, "assignments")
    audit = read_table(spark, BASE, "assignment_audit")
    land(requests, ["received_at", "request_id"], scratch + "/in", 3)

    def run():
        stream_admissions(spark, scratch + "/in", ledger, audit, scratch + "/ledger", scratch + "/audit",
                          scratch + "/state", scratch + "/ck", max_files_per_trigger=1)
    run()
    before = rows_of(read_stream_decisions(spark, scratch + "/state"))
    n_ledger = read_appendable(spark, scratch + "/ledger", SCHEMAS["assignments"]).count()
    n_audit = read_appendable(spark, scratch + "/audit", SCHEMAS["assignment_audit"]).count()
    _forget_last_commit(scratch + "/ck")
    run()
    assert rows_of(read_stream_decisions(spark, scratch + "/state")) == before
    assert read_appendable(spark, scratch + "/ledger", SCHEMAS["assignments"]).count() == n_ledger
    assert read_appendable(spark, scratch + "/audit", SCHEMAS["assignment_audit"]).count() == n_audit


def test_coverage_stream_replayed_batch_changes_nothing(spark, scratch):
    daily = read_table(spark, BASE, "daily_metrics")
    land(daily, ["reported_at"], scratch + "/in", 3)
    args = (spark, scratch + "/in", scratch + "/received", scratch + "/coverage", scratch + "/ck")
    keep_coverage_current(*args, max_files_per_trigger=1)
    _forget_last_commit(scratch + "/ck")
    keep_coverage_current(*args, max_files_per_trigger=1)
    assert rows_of(read_coverage(spark, scratch + "/coverage")) == rows_of(X.vaccination_coverage(daily))


def test_insert_stream_replayed_batch_adds_nothing(spark, scratch):
    inserts = read_table(spark, BASE, "assignment_inserts")
    ledger = read_table(spark, BASE, "assignments")
    audit = read_table(spark, BASE, "assignment_audit")
    land(inserts, ["submitted_at", "statement_id"], scratch + "/in", 3)

    def run():
        stream_statements(spark, scratch + "/in", ledger, audit, scratch + "/ledger", scratch + "/audit",
                          scratch + "/state", scratch + "/ck", max_files_per_trigger=1)
    run()
    before = rows_of(read_statement_verdicts(spark, scratch + "/state"))
    n_audit = read_appendable(spark, scratch + "/audit", SCHEMAS["assignment_audit"]).count()
    _forget_last_commit(scratch + "/ck")
    run()
    assert rows_of(read_statement_verdicts(spark, scratch + "/state")) == before
    assert read_appendable(spark, scratch + "/audit", SCHEMAS["assignment_audit"]).count() == n_audit
