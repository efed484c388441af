"""Declared form rules, links and field mappings on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.functions.calendar import SATURDAY, SUNDAY, nth_working_day_after, with_holidays
from ledgerline.functions.field_mapping import Mapping, map_fields
from ledgerline.functions.form_rules import Allowed, Required, Unique, broken_rules
from ledgerline.functions.links import Fetch, fetch_links
from ledgerline.plans.catalog import JOBS


def test_each_kind_of_rule(spark):
    rows = spark.createDataFrame([
        ("a", "", "x", ["ok", "bad"], 1), ("b", None, "", [], 0), ("c", "set", "y", None, 1), ("d", "set", None, ["", None], 1), ("e", "v", "z", ["ok"], 1),
    ], "name string, v string, w string, list array<string>, n int")
    rules = [Required("v_required", "v", "n = 1"), Required("w_required", "w"), Allowed("w_allowed", "w", ("x", "y")),
             Allowed("list_allowed", "list", ("ok",)), Unique("v_unique", ("v",))]
    got = {(r["name"], r["rule"]) for r in broken_rules(rows, "t", rules).collect()}
    assert got == {("a", "v_required"), ("a", "list_allowed"), ("b", "w_required"), ("d", "w_required"), ("e", "w_allowed"),
                   ("c", "v_unique"), ("d", "v_unique")}


def test_unique_values_of_several_columns_under_a_hot_value(spark):
    """Unset is a value here, but NULL and the empty text are two; one value is in most rows."""
    rows = [("a", None, 1), ("b", None, 1), ("c", "", 1), ("d", "x", None), ("e", "x", 2)] + [(f"h{i}", "hot", 7) for i in range(5000)]
    table = spark.createDataFrame(rows, "name string, v string, n int")
    got = {r["name"] for r in broken_rules(table, "t", [Unique("pair", ("v", "n"))]).collect()}
    assert got == {"a", "b", *(f"h{i}" for i in range(5000))}


def test_links_are_resolved_in_order_of_dependence(spark):
    people = spark.createDataFrame([("E1", "Ann", "E2"), ("E2", "Ben", None)], "name string, full_name string, boss string")
    cars = spark.createDataFrame([("K1", "E1")], "name string, driver string")
    rows = spark.createDataFrame([("D1", "K1"), ("D2", "K9"), ("D3", None)], "doc string, car string")
    links = [Fetch("boss_name", "boss", "people", "full_name"), Fetch("boss", "driver", "people", "boss"), Fetch("driver", "car", "cars", "driver"),
             Fetch("driver_name", "driver", "people", "full_name")]
    got = fetch_links(rows, links, {"people": people, "cars": cars}).select("doc", "driver_name", "boss_name").collect()
    assert sorted(map(tuple, got), key=str) == [("D1", "Ann", "Ben"), ("D2", None, None), ("D3", None, None)]
    with pytest.raises(ValueError, match="boss"):
        fetch_links(rows, links[:1], {"people": people})


def test_fields_are_mapped_by_name(spark):
    rows = spark.createDataFrame([("S1", "Open", "2020-01-01", "it")], "name string, status string, birth string, unit string")
    draft = map_fields(rows, Mapping("s", "t", {"name": "ref", "birth": "born"}, frozenset({"status"})), ("ref", "status", "name", "unit", "date", "born"))
    assert draft.collect()[0].asDict() == {"target_table": "t", "source_table": "s", "source_name": "S1", "ref": "S1", "unit": "it", "born": "2020-01-01"}


def test_drafts_take_each_field_from_its_own(spark, sf001):
    drafts = JOBS["derive_documents"](spark, sf001)
    assert {r[0] for r in drafts.select("target_table").distinct().collect()} == {"exit_form", "visa_process", "activity", "asset_handover", "asset_return"}
    visas = drafts.where("target_table = 'visa_process'")
    assert "status" not in drafts.columns and visas.where("date is not null").isEmpty() and not visas.where("date_of_birth is not null").isEmpty()


@pytest.mark.parametrize("weekend", [(SATURDAY,), (SATURDAY, SUNDAY)])
def test_working_days_equal_stepping_day_by_day(spark, weekend):
    """One company is closed for over a year, one has scattered holidays, one has none."""
    start = dt.date(2023, 12, 20)
    off = {"closed": {start + dt.timedelta(days=i) for i in range(5, 420)}, "usual": {start + dt.timedelta(days=i * i % 60) for i in range(12)}, "none": set()}
    holidays = spark.createDataFrame([(c, d) for c, days in off.items() for d in [*days, *list(days)[:2]]], "company string, holiday_date date")
    rows = [(c, start + dt.timedelta(days=i), n) for c in off for i in range(25) for n in range(5)]
    opened = with_holidays(spark.createDataFrame(rows, "company string, opening_date date, n int"), holidays, weekend)
    got = nth_working_day_after(opened, weekend).collect()
    assert len(got) == len(rows)
    for r in got:
        day, left = r.opening_date, r.n
        assert r.is_holiday == (day in off[r.company])
        while left:
            day += dt.timedelta(days=1)
            left -= day not in off[r.company] and day.isoweekday() % 7 + 1 not in weekend
        assert r.due_date == day, r
