"""Project rules without a fixed SQL form, against plain-Python versions on the small and odd tables."""

import os

import pytest

from ledgerline.plans.catalog import JOBS

from .conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def _project_events(spark, folder):
    rows = spark.read.parquet(f"{folder}/doc_change.parquet").where("table_name = 'project'").collect()
    seen, events = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            events.append(r)
    by_project = {}
    for r in events:
        by_project.setdefault(r["name"], []).append(r)
    return by_project


@pytest.mark.parametrize("name", FOLDERS)
def test_sync_project_tasks_matches_python(spark, name):
    folder = os.path.join(data_root(), name)
    want = set()
    for project, evs in _project_events(spark, folder).items():
        cur, prev = evs[-1], (evs[-2] if len(evs) > 1 else None)
        old = {ln["task_id"]: ln for ln in (prev["lines"] or []) if ln["task_id"] is not None} if prev is not None else {}
        for ln in cur["lines"] or []:
            if ln["task_id"] is None:
                action = "insert"
            else:
                o = old.get(ln["task_id"])
                fields = ("title", "status", "start_date", "end_date", "description")
                if not old or (o is not None and any(ln[f] != o[f] for f in fields)):
                    action = "update"
                else:
                    continue
            assignee = ln["assigned_to"]
            if not assignee and ln["task_id"] is not None and old.get(ln["task_id"]) is not None:
                assignee = old[ln["task_id"]]["assigned_to"]
            want.add((project, ln["idx"], ln["task_id"], action, assignee))
    got = JOBS["sync_project_tasks"](spark, folder).select(
        "project", "line_idx", "task_id", "action", "assigned_to").collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("name", FOLDERS)
def test_backfill_project_tasks_matches_python(spark, name):
    folder = os.path.join(data_root(), name)
    want = set()
    for project, evs in _project_events(spark, folder).items():
        current = {ln["task_id"] for ln in evs[-1]["lines"] or [] if ln["task_id"] is not None}
        latest = {}
        for e in evs:
            for ln in e["lines"] or []:
                if ln["task_id"] is not None:
                    latest[ln["task_id"]] = ln
        missing = [ln for t, ln in latest.items() if t not in current]
        missing.sort(key=lambda ln: (ln["start_date"] is None, ln["start_date"] or 0, ln["status"] or "",
                                     ln["task_id"]))
        top = max([ln["idx"] for ln in evs[-1]["lines"] or []], default=0)
        for i, ln in enumerate(missing, start=1):
            want.add((project, ln["task_id"], top + i, ln["title"]))
    got = JOBS["backfill_project_tasks"](spark, folder).select("project", "task_id", "idx", "title").collect()
    assert {tuple(r) for r in got} == want


LEAD_STATUSES = {"Lead", "Open", "Get Details", "Call Back", "On Hold"}


@pytest.mark.parametrize("name", FOLDERS)
def test_daily_work_items_match_python(spark, name):
    import datetime as dt

    folder = os.path.join(data_root(), name)
    day = dt.date(2024, 5, 14)
    want = set()

    def is_set(v):
        return v is not None and v != ""

    for project, evs in _project_events(spark, folder).items():
        for ln in evs[-1]["lines"] or []:
            if ln["status"] in ("Open", "Overdue") and ln["end_date"] is not None and ln["end_date"] <= day \
                    and is_set(ln["assigned_to"]):
                want.add((ln["assigned_to"], "Task", ln["task_id"] or f"{project}#{ln['idx']}"))
    for r in spark.read.parquet(f"{folder}/crm_lead.parquet").collect():
        if r["status"] in LEAD_STATUSES and r["contact_date"] is not None and r["contact_date"].date() <= day \
                and is_set(r["contact_by"]):
            want.add((r["contact_by"], "Lead", r["name"]))
    changes = spark.read.parquet(f"{folder}/doc_change.parquet").collect()
    latest, first = {}, {}
    for r in sorted(changes, key=lambda r: r["seq"]):
        key = (r["table_name"], r["name"])
        latest[key] = r
        first.setdefault(key, r)
    for (table, doc), r in latest.items():
        if table == "opportunity" and r["status"] in ("Open", "Replied") and r["contact_date"] is not None \
                and r["contact_date"].date() <= day and is_set(r["contact_by"]):
            want.add((r["contact_by"], "Opportunity", doc))
        if table == "quotation" and r["status"] == "Open" and r["docstatus"] < 2 \
                and is_set(first[(table, doc)]["actor"]):
            want.add((first[(table, doc)]["actor"], "Quotation", doc))
    for r in spark.read.parquet(f"{folder}/ticket.parquet").collect():
        if r["status"] == "Open" and is_set(r["assigned_to"]):
            want.add((r["assigned_to"], "Ticket", r["name"]))
    logins = {}
    for r in spark.read.parquet(f"{folder}/employee.parquet").select("company_email", "user_id").collect():
        if r.user_id:
            logins[r.company_email] = min(r.user_id, logins.get(r.company_email, r.user_id))
    want |= {(logins.get(r.owner, r.owner), "To-do", r.todo) for r in JOBS["due_todos"](spark, folder).collect()}
    got = JOBS["daily_work_items"](spark, folder).select("user", "feed", "item").collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def _project(seq, name, kind, template, lines, party="C1"):
    line = lambda task, status: (1, None, None, None, None, None, "t", status, None, None, task, None, None)
    return (seq, "project", name, kind, party, template, None, None, 0, "Open", [line(*x) for x in lines])


def test_progress_and_template_follow_the_deciding_project(spark):
    from ledgerline.operators import projects
    from tests.test_meetings_templates import CHANGE_SCHEMA

    log = spark.createDataFrame([
        _project(1, "P1", "Cloud", "T-cloud", [("K1", "Closed"), ("K2", "Open")]),
        _project(2, "P2", "External", "T-old", [("K1", "Working")]),
    ], CHANGE_SCHEMA)
    assert [tuple(r) for r in projects.task_progress(log).collect()] == [("K2", "P1", 0)]
    orders = spark.createDataFrame([("SO-1", "C1", 1, "2024-01-01", "Cloud")],
                                   "name string, customer string, docstatus int, transaction_date string, project_type string")
    templates = spark.createDataFrame([("T-cloud-2", "Cloud"), ("T-cloud-1", "Cloud"), ("T-none", None)], "name string, project_type string")
    got = {r.project: (r.project_type, r.project_template) for r in projects.project_defaults(log, orders, templates).collect()}
    assert got == {"P1": ("Cloud", "T-cloud"), "P2": ("Cloud", "T-cloud-1")}
