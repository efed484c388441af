"""Meeting messages and template expansion on small hand-made rows (names and addresses are made up)."""

import datetime as dt

from ledgerline.operators import meetings as mt
from ledgerline.operators import projects as pj

MEETING_SCHEMA = """name string, title string, status string, planned_date date, meeting_date date, from_time string,
    to_time string, minutes string, agenda array<struct<idx:int,description:string>>,
    company_attendees array<struct<idx:int,employee:string,full_name:string,user_id:string>>,
    customer_attendees array<struct<idx:int,person_name:string,email_id:string>>,
    actions array<struct<idx:int,action:string,responsible:string,expected_completion_date:date>>"""


def _meetings(spark):
    d, ann = dt.date, (1, "E1", "Ann Lee", "ann@x.test")
    return spark.createDataFrame([
        ("M1", "Review", "Planned", d(2024, 5, 1), d(2024, 5, 6), "09:30:00", "10:15:00", None,
         [(2, "Budget"), (1, "Scope")], [ann, (2, "E2", "No Address", None), ann],
         [(1, "Bo Chen", " bo@y.test "), (2, "Blank", ""), (3, "Bo Chen", "bo@y.test")], []),
        ("M2", "Wrap-up", "Invitation Sent", None, d(2024, 5, 7), "14:00:00", "15:00:00", "All agreed.", [(1, "Close")], [ann],
         [(1, None, "bo@y.test")], [(2, "Send report", None, None), (1, "Book room", "ann@x.test", d(2024, 5, 20))]),
        ("M3", "Done", "Completed", None, d(2024, 5, 8), "14:00:00", "15:00:00", "Old minutes.", [], [ann], [], []),
        ("M4", "No minutes", "Invitation Sent", None, d(2024, 5, 9), "14:00:00", "15:00:00", "", [], [ann], [], []),
        ("M5", "No agenda", "Planned", None, d(2024, 5, 9), "14:00:00", "15:00:00", "", [], [ann], [], []),
    ], MEETING_SCHEMA)


def test_invitations_one_per_addressed_attendee(spark):
    rows = mt.meeting_invitations(_meetings(spark)).collect()
    assert sorted((r["meeting"], r["recipient"], r["attendee_kind"]) for r in rows) == [
        ("M1", "ann@x.test", "internal"), ("M1", "bo@y.test", "external"), ("M5", "ann@x.test", "internal")]
    bo = next(r for r in rows if r["recipient"] == "bo@y.test")
    assert bo["subject"] == "6 May 2024, 09:30: Review"
    assert bo["body"].startswith("Hello Bo Chen,\n")
    assert "Monday 6 May 2024, 09:30-10:15" in bo["body"]
    assert bo["body"].endswith("Topics:\n1. Scope\n2. Budget")
    assert bo["new_status"] == "Invitation Sent"
    assert next(r for r in rows if r["meeting"] == "M5")["body"].endswith("9 May 2024, 14:00-15:00.")


def test_minutes_carry_ordered_actions(spark):
    rows = mt.meeting_minutes(_meetings(spark)).collect()
    assert sorted((r["meeting"], r["recipient"]) for r in rows) == [("M2", "ann@x.test"), ("M2", "bo@y.test")]
    contact = next(r for r in rows if r["recipient"] == "bo@y.test")
    assert contact["attendee_name"] == "bo@y.test"
    assert contact["subject"] == "What was decided: Wrap-up, 7 May 2024"
    assert "held on 7 May 2024" in contact["body"]
    assert contact["body"].endswith("All agreed.\n\nNext steps (what | who | by when)\n"
                                    "Book room | ann@x.test | 20-05-2024\nSend report | - | -")


def test_every_addressed_attendee_of_planned_meetings_is_invited(spark, sf001):
    table = spark.read.parquet(f"{sf001}/meeting.parquet")
    want = set()
    for m in table.where("status = 'Planned'").collect():
        addresses = [a["user_id"] for a in m["company_attendees"]] + [a["email_id"] for a in m["customer_attendees"]]
        want |= {(m["name"], a.strip(" ")) for a in addresses if a and a.strip(" ")}
    got = [(r["meeting"], r["recipient"]) for r in mt.meeting_invitations(table).collect() if r["body"]]
    assert sorted(got) == sorted(want) and want


LINE = ("struct<idx:int,item_code:string,item_name:string,link_name:string,qty:decimal(18,6),rate:decimal(18,6),"
        "title:string,status:string,start_date:date,end_date:date,task_id:string,assigned_to:string,"
        "description:string>")
CHANGE_SCHEMA = (f"seq long, table_name string, name string, kind string, party string, link_name string, "
                 f"amount decimal(18,6), doc_date date, docstatus int, status string, lines array<{LINE}>")


def _line(idx, task_id):
    return (idx, None, None, None, None, None, f"T{idx}", "Open", None, None, task_id, None, None)


def test_template_expansion_only_for_projects_without_tasks(spark):
    d = dt.date
    changes = spark.createDataFrame([
        (1, "project", "P1", "", "C", "TPL", None, d(2024, 1, 10), 0, "Open", []),
        (2, "project", "P2", "Telephony", "C", "TPL", None, None, 0, "Open", [_line(1, None)]),
        (3, "project", "P3", "", "C", "TPL", None, d(2024, 1, 1), 0, "Open", [_line(1, "TASK-1")]),
        (4, "project", "P4", "", "C", None, None, d(2024, 1, 1), 0, "Open", []),
        # P5's latest state has no tasks; an earlier one had.
        (5, "project", "P5", "", "C", "TPL", None, d(2024, 2, 1), 0, "Open", [_line(1, "TASK-2")]),
        (6, "project", "P5", "", "C", "TPL", None, d(2024, 2, 1), 0, "Open", None),
        (7, "project", "P6", "", "C", "Missing", None, d(2024, 2, 1), 0, "Open", []),
    ], CHANGE_SCHEMA)
    templates = spark.createDataFrame([
        ("TPL", "Managed Services", [(1, "Plan", 0, 5, "plan it", 1.0, "u@x.test"), (2, "Build", 3, 10, None, 2.0, None)]),
        ("Empty", None, []),
    ], "name string, project_type string, tasks array<struct<idx:int,subject:string,start:int,duration:int,"
       "description:string,task_weight:double,assign_to:string>>")
    rows = pj.expand_project_templates(changes, templates, "2024-03-01").collect()
    got = sorted((r["project"], r["idx"], r["status"], r["exp_start_date"], r["exp_end_date"], r["project_type"])
                 for r in rows)
    assert got == [
        ("P1", 1, "Open", d(2024, 1, 10), d(2024, 1, 15), "Managed Services"),
        ("P1", 2, "Open", d(2024, 1, 13), d(2024, 1, 23), "Managed Services"),
        ("P2", 1, "Open", d(2024, 3, 1), d(2024, 3, 6), "Telephony"),
        ("P2", 2, "Open", d(2024, 3, 4), d(2024, 3, 14), "Telephony"),
        ("P5", 1, "Open", d(2024, 2, 1), d(2024, 2, 6), "Managed Services"),
        ("P5", 2, "Open", d(2024, 2, 4), d(2024, 2, 14), "Managed Services"),
    ]
