"""Ownership handover: chain resolution against a step-by-step replay, and the change sets."""

import random

from ledgerline.operators import handover as ho

HANDOVER_SCHEMA = (
    "seq long, name string, docstatus int, existing_user_id string, new_user_id string, "
    "existing_sales_person string, "
    "new_sales_person string, existing_role_profile string"
)


def _replay(moves, owners):
    """Apply moves one at a time in seq order: each takes all the mover holds."""
    owners = dict(owners)
    for src, dst, _ in sorted(moves, key=lambda m: m[2]):
        for item, holder in owners.items():
            if holder == src:
                owners[item] = dst
    return owners


def test_chains_match_replay(spark):
    rng = random.Random(7)
    moves, owners = [], {}
    for case in range(60):
        people = [f"c{case}-{p}" for p in "ABCDE"]
        seqs = rng.sample(range(1, 40), rng.randint(1, 8))
        moves += [(rng.choice(people), rng.choice(people), s) for s in seqs]
        owners.update({f"c{case}-item{i}": rng.choice(people) for i in range(6)})
    # Repeated delivery of one move must not change anything.
    moves.append(moves[0])
    df = spark.createDataFrame(moves, "from_holder string, to_holder string, seq long")
    chains = ho.resolve_chains(spark, df)
    assert {r["kind"] for r in chains.collect()} == {""}
    final = {r["origin"]: r["final_holder"] for r in chains.collect()}
    got = {item: final.get(holder, holder) for item, holder in owners.items()}
    assert got == _replay(moves, owners)


def test_long_chain_resolves_past_any_step_limit(spark):
    # A relay of 300 handovers, each successor leaving in turn, plus a second holder joining late.
    moves = [(f"u{i}", f"u{i + 1}", i + 1) for i in range(300)]
    moves.append(("late", "u150", 500))
    df = spark.createDataFrame(moves, "from_holder string, to_holder string, seq long")
    got = {r["origin"]: (r["final_holder"], r["decided_by"]) for r in ho.resolve_chains(spark, df).collect()}
    want = {f"u{i}": ("u300", 300) for i in range(300)}
    want["late"] = ("u150", 500)
    assert got == want


def _frames(spark):
    handovers = spark.createDataFrame([
        # A -> B saved then submitted, then B -> C submitted: A's and B's work ends with C.
        (10, "HO-1", 0, "a@x", "b@x", "SP Ann", "SP Bob", "Sales"),
        (11, "HO-1", 1, "a@x", "b@x", "SP Ann", "SP Bob", "Sales"),
        (20, "HO-2", 1, "b@x", "c@x", None, "SP Cy", "Support"),
        # D -> E was submitted and later cancelled: it does not apply.
        (30, "HO-3", 1, "d@x", "e@x", "SP Dee", "SP Eve", "HR"),
        (31, "HO-3", 2, "d@x", "e@x", "SP Dee", "SP Eve", "HR"),
    ], HANDOVER_SCHEMA)
    leads = spark.createDataFrame([
        ("L1", "a@x", "SP Ann"), ("L2", "b@x", "SP Bob"), ("L3", "d@x", "SP Dee"), ("L4", None, None),
        ("L5", "c@x", "SP Ann"),
    ], "name string, lead_owner string, sales_account_manager string")
    opportunities = spark.createDataFrame([("O1", "a@x"), ("O2", ""), ("O3", "e@x")], "name string, contact_by string")
    users = spark.createDataFrame([
        ("a@x", "Ann", None), ("b@x", "Bob", "Old"), ("c@x", "Cy", None), ("d@x", "Dee", None), ("e@x", "Eve", None),
    ], "name string, full_name string, role_profile_name string")
    perms = spark.createDataFrame([("P1", "a@x", "Sales Person", "SP Other"), ("P2", "d@x", "Company", "X"), ("P3", "e@x", "Sales Person", "Q"),
                                   ("P4", "m@x", "Sales Person", "SP Ann"), ("P5", "m@x", "Sales Person", "SP Eve")],
                                  "name string, user string, allow string, for_value string")
    return handovers, leads, opportunities, users, perms


def _cells(df):
    return {(r["table_name"], r["name"], r["column_name"]): (r["old_value"], r["new_value"]) for r in df.collect()}


def test_handover_moves_chained_work(spark):
    handovers, leads, opportunities, users, perms = _frames(spark)
    cells = _cells(ho.ownership_handover(spark, handovers, leads, opportunities, users, perms))
    assert cells[("crm_lead", "L1", "lead_owner")] == ("a@x", "c@x")
    assert cells[("crm_lead", "L1", "lead_owner_name")] == (None, "Cy")
    assert cells[("crm_lead", "L2", "lead_owner")] == ("b@x", "c@x")
    # Only HO-1 names both sales persons, so only SP Ann's leads change manager.
    assert cells[("crm_lead", "L1", "sales_account_manager")] == ("SP Ann", "SP Bob")
    assert cells[("crm_lead", "L5", "sales_account_manager")] == ("SP Ann", "SP Bob")
    assert ("crm_lead", "L2", "sales_account_manager") not in cells
    assert not any(k[1] in ("L3", "L4") for k in cells)
    assert cells[("opportunity", "O1", "contact_by")] == ("a@x", "c@x")
    assert not any(k[1] in ("O2", "O3") for k in cells)
    assert cells[("app_user", "b@x", "role_profile_name")] == ("Old", "Sales")
    assert cells[("app_user", "c@x", "role_profile_name")] == (None, "Support")
    assert ("app_user", "e@x", "role_profile_name") not in cells
    moved = {k: v for k, v in cells.items() if k[0] == "user_permission"}
    assert sorted(v for k, v in moved.items() if k[2] == "user") == [("a@x", "c@x")]
    assert sorted(v for k, v in moved.items() if k[2] == "for_value") == [("SP Other", "SP Bob")]  # not the manager m@x's
    assert sorted(v for k, v in moved.items() if k[2] == "apply_for_all_roles") == [(None, "0")]


def test_reversal_moves_everything_back(spark):
    handovers, leads, opportunities, users, perms = _frames(spark)
    cells = _cells(ho.ownership_handover_reversal(spark, handovers, leads, opportunities, users, perms))
    # Only HO-3 is cancelled: all that Eve holds goes to Dee, whoever held it first.
    moved = {k[2]: v for k, v in cells.items() if k[0] == "user_permission"}
    assert moved == {"user": ("e@x", "d@x"), "apply_for_all_roles": (None, "0"), "for_value": ("Q", "SP Dee")}
    assert {k: v for k, v in cells.items() if k[0] != "user_permission"} == {
        ("opportunity", "O3", "contact_by"): ("e@x", "d@x"),
        ("opportunity", "O3", "contact_by_name"): (None, "Dee"),
    }


def test_stored_handovers_match_a_replay(spark, sf001):
    from ledgerline.plans.staff_jobs import ownership_handover
    from ledgerline.sources.tables import Tables

    t = Tables(spark, sf001)
    before = dict(t.crm_lead.select("name", "lead_owner").toPandas().itertuples(index=False))
    after = dict(before)
    for h in t.staff_document.where("kind = 'Handover' AND docstatus = 1").orderBy("seq").collect():
        after.update({lead: h["successor"] for lead, owner in after.items() if owner == h["leaver"]})
    out = ownership_handover(spark, sf001).where("table_name = 'crm_lead' AND column_name = 'lead_owner'").collect()
    got = {r["name"]: r["new_value"] for r in out if r["old_value"] != r["new_value"]}
    assert len(out) == len({r["name"] for r in out})
    assert got == {lead: owner for lead, owner in after.items() if owner != before[lead]} and got
