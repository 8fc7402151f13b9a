"""Plain sequential loops stating the capacity rules; tests compare the jobs with them."""

from __future__ import annotations

from collections import defaultdict

CAP = 100


def opening(ledger_rows) -> dict:
    totals: dict = defaultdict(int)
    for project, _employee, hours in ledger_rows:
        if project is not None and hours is not None:
            totals[project] += hours
    return totals


def admit(requests, ledger_rows, order_key) -> dict:
    """request_id -> accepted, deciding requests one at a time in ``order_key`` order."""
    totals = opening(ledger_rows)
    verdicts = {}
    for r in sorted(requests, key=order_key):
        project, hours = r["project_id"], r["hours"]
        if hours is None:
            verdicts[r["request_id"]] = True
        elif project is None:
            verdicts[r["request_id"]] = hours <= CAP
        elif totals[project] + hours <= CAP:
            totals[project] += hours
            verdicts[r["request_id"]] = True
        else:
            verdicts[r["request_id"]] = False
    return verdicts


def statements(rows, ledger_rows) -> dict:
    """statement_id -> (accepted, first failing row_no), statements in (submitted_at, id) order."""
    totals = opening(ledger_rows)
    by_stmt: dict = defaultdict(list)
    for r in rows:
        by_stmt[r["statement_id"]].append(r)
    order = sorted(by_stmt, key=lambda s: (min(r["submitted_at"] for r in by_stmt[s]), s))
    out = {}
    for s in order:
        added: dict = defaultdict(int)
        failed = None
        for r in sorted(by_stmt[s], key=lambda r: r["row_no"]):
            p, h = r["project_id"], r["hours"]
            if h is None:
                continue
            if p is None:
                if h > CAP and failed is None:
                    failed = r["row_no"]
                continue
            added[p] += h
            if totals[p] + added[p] > CAP and failed is None:
                failed = r["row_no"]
        out[s] = (failed is None, failed)
        if failed is None:
            for p, a in added.items():
                totals[p] += a
    return out
