"""Meeting invitations and minutes as outbox-ready messages, one per attendee.

A meeting row holds its agenda, attendees and actions as arrays, so every message is built
from that row alone: no join and no shuffle. Attendees without an address get no message, and
an address entered twice gets one. Nothing is sent: the result feeds the outbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_set

MESSAGE_COLUMNS = ["meeting", "recipient", "attendee_name", "attendee_kind", "subject", "body", "new_status"]


def _ordered_text(rows: str, line) -> F.Column:
    """The lines of an array's entries in ``idx`` order, NULL if there are none."""
    lines = F.transform(F.array_sort(rows), line)
    return F.when(F.size(rows) > 0, F.array_join(lines, "\n"))


def _attendees() -> F.Column:
    """Everyone on the two lists who has an address, each address once; colleagues come first."""
    def person(address: F.Column, name: F.Column, kind: str) -> F.Column:
        address = F.trim(address)
        return F.struct(address.alias("recipient"), F.coalesce(name, address).alias("attendee_name"),
                        F.lit(kind).alias("attendee_kind"))

    people = F.filter(F.concat(
        F.transform("company_attendees", lambda a: person(a["user_id"], F.coalesce(a["full_name"], a["employee"]), "internal")),
        F.transform("customer_attendees", lambda a: person(a["email_id"], a["person_name"], "external")),
    ), lambda a: a["recipient"] != "")
    addresses = F.transform(people, lambda a: a["recipient"])
    return F.filter(people, lambda a, i: F.array_position(addresses, a["recipient"]) == i + 1)


def _messages(meetings: DataFrame, subject: F.Column, text: F.Column, new_status: str) -> DataFrame:
    """One message per attendee: a greeting by name, then the meeting's text."""
    return meetings.select(F.col("name").alias("meeting"), subject.alias("subject"), text.alias("_text"),
                           F.explode(_attendees()).alias("_a")).select(
        "meeting", "_a.*", "subject",
        F.concat(F.lit("Hello "), F.col("_a.attendee_name"), F.lit(",\n"), F.col("_text")).alias("body"),
        F.lit(new_status).alias("new_status"),
    ).select(*MESSAGE_COLUMNS)


def _hhmm(t: str) -> F.Column:
    return F.substring(F.col(t), 1, 5)


def meeting_invitations(meetings: DataFrame) -> DataFrame:
    """Invitations for Planned meetings: one per attendee, after which the meeting is Invitation Sent.

    The body gives the planned and meeting dates, the start and end time
    (HH:mm) and the numbered agenda in ``idx`` order; it opens with the
    attendee's name.
    """
    topics = _ordered_text("agenda", lambda a: F.concat(a["idx"].cast("string"), F.lit(". "), F.coalesce(a["description"], F.lit(""))))
    subject = F.concat(F.date_format("meeting_date", "d MMM yyyy"), F.lit(", "), _hhmm("from_time"), F.lit(": "), F.col("title"))
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("you are invited to "), F.col("title"), F.lit(", "), F.date_format("meeting_date", "EEEE d MMMM yyyy"),
                 F.lit(", "), _hhmm("from_time"), F.lit("-"), _hhmm("to_time"), F.lit(".")),
        F.concat(F.lit("It was first planned for "), F.date_format("planned_date", "d MMMM yyyy"), F.lit(".")),
        F.concat(F.lit("Topics:\n"), topics),
    )
    return _messages(meetings.where(F.col("status") == "Planned"), subject, text, "Invitation Sent")


def meeting_minutes(meetings: DataFrame) -> DataFrame:
    """Minutes for meetings that have them and are not Completed or Cancelled; then Completed.

    Every attendee with an address gets the minutes and the whole action
    table (action, responsible, expected completion date) in ``idx`` order,
    addressed by name.
    """
    steps = _ordered_text("actions", lambda a: F.concat_ws(
        " | ", F.coalesce(a["action"], F.lit("")), F.coalesce(a["responsible"], F.lit("-")),
        F.coalesce(F.date_format(a["expected_completion_date"], "dd-MM-yyyy"), F.lit("-"))))
    subject = F.concat(F.lit("What was decided: "), F.col("title"), F.lit(", "), F.date_format("meeting_date", "d MMM yyyy"))
    text = F.concat(
        F.lit("these are the notes of "), F.col("title"), F.lit(", held on "), F.date_format("meeting_date", "d MMMM yyyy"),
        F.lit(":\n\n"), F.col("minutes"),
        F.coalesce(F.concat(F.lit("\n\nNext steps (what | who | by when)\n"), steps), F.lit("")))
    due = meetings.where(is_set("minutes") & ~F.col("status").isin("Completed", "Cancelled"))
    return _messages(due, subject, text, "Completed")
