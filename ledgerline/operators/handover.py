"""Ownership handover: move a leaver's work to a successor, and move it back on cancel.

A handover row names a leaver (``existing_user_id``), a successor
(``new_user_id``), optionally both sales persons and
the leaver's role profile. Submitting it gives the successor the leaver's
leads (owner), opportunities (next contact), user permissions and role
profile; when both sales persons are named, the leads' account manager and
Sales Person permission values move too. Cancelling it moves everything the
successor owns back to the leaver (all of it, not only what the handover
moved) and leaves the role profile in place.

Handovers are applied in ``seq`` order, so they chain: A -> B followed by
B -> C leaves A's and B's work with C, while B -> C followed by A -> B
leaves A's work with B. Chains are resolved on the handover table (which
grows with the number of leavers, not with leads or opportunities) before
one join per target table.

Results are cell-level change sets ``(table_name, name, column_name,
old_value, new_value, decided_by)``: ``decided_by`` is the ``seq`` of the
handover that set the final value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import is_set
from ..session import materialize

CHANGE_COLUMNS = ["table_name", "name", "column_name", "old_value", "new_value", "decided_by"]

HANDOVER_COLUMNS = [
    "seq", "name", "docstatus", "existing_user_id", "new_user_id", "existing_sales_person", "new_sales_person",
    "existing_role_profile",
]


def handovers_of(staff_documents: DataFrame) -> DataFrame:
    """The handovers among staff documents, as :data:`HANDOVER_COLUMNS`."""
    return staff_documents.where(F.col("kind") == "Handover").select(
        "seq", "name", "docstatus", F.col("leaver").alias("existing_user_id"), F.col("successor").alias("new_user_id"),
        F.col("leaver_sales_person").alias("existing_sales_person"),
        F.col("successor_sales_person").alias("new_sales_person"), F.col("role_profile").alias("existing_role_profile"))


def _follow_to_end(pointers: DataFrame) -> DataFrame:
    """Move every pointer to the end of its chain by pointer doubling.

    ``pointers``: ``(kind, holder, at_seq) -> (to_holder, to_seq, label)``, at
    most one per key; the last label set on the way stays. Each round replaces a pointer by its target's pointer when
    the target has one, so after ``r`` rounds a pointer has jumped up to
    ``2^r`` steps: a chain of ``n`` steps ends in about ``log2(n) + 1``
    rounds, each one equi-join of the pointer table with itself. Targets
    always lie at a higher seq, so there are no cycles. Every round is
    materialised, which keeps the plan short however many rounds run.
    """
    current = pointers
    while True:
        step = current.select(
            "kind", F.col("holder").alias("to_holder"), F.col("at_seq").alias("to_seq"),
            F.col("to_holder").alias("_next_holder"), F.col("to_seq").alias("_next_seq"),
            F.col("label").alias("_next_label"),
        )
        jumped = materialize(current.join(step, ["kind", "to_holder", "to_seq"], "left").select(
            "kind", "holder", "at_seq",
            F.coalesce("_next_holder", "to_holder").alias("to_holder"),
            F.coalesce("_next_seq", "to_seq").alias("to_seq"),
            F.coalesce("_next_label", "label").alias("label"),
            F.col("_next_seq").isNotNull().alias("_moved"),
        ))
        if not jumped.where(F.col("_moved")).take(1):
            return jumped.drop("_moved")
        current = jumped.drop("_moved")


def resolve_chains(spark: SparkSession, moves: DataFrame) -> DataFrame:
    """Final holder of whatever each holder had before the first move.

    ``moves``: ``(from_holder, to_holder, seq)`` and optionally ``kind``
    (separate chains per kind, such as users and sales persons), applied in
    ``seq`` order; each move takes everything ``from_holder`` has at that
    moment. Returns ``(kind, origin, final_holder, decided_by)`` for every
    holder that moves anything, ``decided_by`` being the ``seq`` of the
    last move on the way. If moves have a ``label``, the last one set on the
    way is returned too.

    Every arrival at a holder (and the start, at seq -1) is paired with that
    holder's first departure after it by one window per holder, in seq
    order; no arrival is paired with every departure. Pointer doubling then
    takes each start to the end of its chain in a logarithmic number of
    self-joins, with no limit on chain length and no row per (start, step).
    The moves, the pointers and the result (all sized by the number of
    moves, not by the tables they are applied to) are materialised, so the
    joins that use the result do not recompute them; the call therefore
    runs Spark jobs before it returns.
    """
    kind = F.col("kind") if "kind" in moves.columns else F.lit("")
    labelled = "label" in moves.columns
    label = (F.col("label") if labelled else F.lit(None)).cast("string").alias("label")
    moves = materialize(
        moves.where(F.col("from_holder").isNotNull() & F.col("to_holder").isNotNull())
        .select(kind.cast("string").alias("kind"), "from_holder", "to_holder", F.col("seq").cast("bigint").alias("seq"), label)
        .dropDuplicates(["kind", "from_holder", "to_holder", "seq"])
    )
    starts = moves.select("kind", F.col("from_holder").alias("holder")).distinct().withColumn(
        "at_seq", F.lit(-1).cast("bigint"))
    arrivals = moves.select("kind", F.col("to_holder").alias("holder"), F.col("seq").alias("at_seq"))
    tokens = starts.unionByName(arrivals).distinct().select(
        "kind", "holder", F.col("at_seq").alias("pos"), F.lit(1).alias("is_token"), "at_seq",
        F.lit(None).cast("struct<to_seq:bigint,to_holder:string,label:string>").alias("departure"),
    )
    departures = moves.select(
        "kind", F.col("from_holder").alias("holder"), F.col("seq").alias("pos"), F.lit(0).alias("is_token"),
        F.lit(None).cast("bigint").alias("at_seq"),
        F.struct(F.col("seq").alias("to_seq"), F.col("to_holder"), F.col("label")).alias("departure"),
    )
    # Departures sort before tokens of the same seq, so a token only sees later ones.
    after = Window.partitionBy("kind", "holder").orderBy("pos", "is_token").rowsBetween(1, Window.unboundedFollowing)
    hops = materialize(
        tokens.unionByName(departures)
        .withColumn("next", F.first("departure", ignorenulls=True).over(after))
        .where((F.col("is_token") == 1) & F.col("next").isNotNull())
        .select("kind", "holder", "at_seq", F.col("next.to_holder").alias("to_holder"),
                F.col("next.to_seq").alias("to_seq"), F.col("next.label").alias("label"))
    )
    ends = _follow_to_end(hops)
    return materialize(starts.join(ends, ["kind", "holder", "at_seq"]).select(
        "kind", F.col("holder").alias("origin"), F.col("to_holder").alias("final_holder"),
        F.col("to_seq").alias("decided_by"), *(["label"] if labelled else []),
    ))


def _submitted(handovers: DataFrame) -> DataFrame:
    """Current state of each handover document: its highest-seq row."""
    latest = handovers.groupBy("name").agg(F.max_by(F.struct(*HANDOVER_COLUMNS), "seq").alias("h"))
    return latest.select("h.*")


def _cell(column: str, old: F.Column | None, new: F.Column, decided_by: F.Column) -> F.Column:
    """A changed cell; it counts only where ``decided_by`` is set."""
    return F.struct(F.lit(column).alias("column_name"), (F.lit(None) if old is None else old).cast("string").alias("old_value"),
                    new.cast("string").alias("new_value"), decided_by.alias("decided_by"))


def _changed_cells(rows: DataFrame, table: str, *cells: F.Column) -> DataFrame:
    changed = F.filter(F.array(*cells), lambda c: c["decided_by"].isNotNull())
    return rows.select(F.lit(table).alias("table_name"), "name", F.explode(changed).alias("_c")).select(
        "table_name", "name", "_c.*")


def _apply_moves(spark: SparkSession, user_moves: DataFrame, person_moves: DataFrame, leads: DataFrame,
                 opportunities: DataFrame, users: DataFrame, permissions: DataFrame) -> DataFrame:
    """The cells that the moves change, with each target table read once."""
    chains = resolve_chains(spark, user_moves.withColumn("kind", F.lit("user"))
                            .unionByName(person_moves.withColumn("kind", F.lit("person")), allowMissingColumns=True))
    names = users.select(F.col("name").alias("final_holder"), "full_name")
    user = chains.where(F.col("kind") == "user").join(names, "final_holder", "left").select(
        F.col("origin").alias("_user"), F.struct(
            F.col("final_holder").alias("to"), F.coalesce("full_name", "final_holder").alias("to_name"),
            "decided_by", "label").alias("u"))
    person = chains.where(F.col("kind") == "person").select(
        F.col("origin").alias("_person"), F.struct(F.col("final_holder").alias("to"), "decided_by").alias("p"))
    by = F.col("u.decided_by")

    moved_leads = (leads.select("name", "lead_owner", "sales_account_manager")
                   .join(user, F.col("lead_owner") == F.col("_user"), "left")
                   .join(person, F.col("sales_account_manager") == F.col("_person"), "left"))
    moved_opportunities = opportunities.join(user, F.col("contact_by") == F.col("_user"))
    moved_permissions = permissions.select("name", "user", "allow", "for_value").join(user, F.col("user") == F.col("_user"))
    # only the moved user's own permissions, whatever sales person they named
    own_person = F.when((F.col("allow") == "Sales Person") & F.col("u.label").isNotNull(), by)
    return _changed_cells(
        moved_leads, "crm_lead",
        _cell("lead_owner", F.col("lead_owner"), F.col("u.to"), by), _cell("lead_owner_name", None, F.col("u.to_name"), by),
        _cell("sales_account_manager", F.col("sales_account_manager"), F.col("p.to"), F.col("p.decided_by")),
    ).unionByName(_changed_cells(
        moved_opportunities, "opportunity",
        _cell("contact_by", F.col("contact_by"), F.col("u.to"), by), _cell("contact_by_name", None, F.col("u.to_name"), by),
    )).unionByName(_changed_cells(
        moved_permissions, "user_permission",
        _cell("user", F.col("user"), F.col("u.to"), by), _cell("apply_for_all_roles", None, F.lit("0"), by),
        _cell("for_value", F.col("for_value"), F.col("u.label"), own_person),
    )).select(*CHANGE_COLUMNS)


def ownership_handover(spark: SparkSession, handovers: DataFrame, leads: DataFrame, opportunities: DataFrame,
                       users: DataFrame, permissions: DataFrame) -> DataFrame:
    """Changes that the submitted handovers make, chained in ``seq`` order.

    ``handovers`` has :data:`HANDOVER_COLUMNS` (several rows per handover
    document as it is saved, submitted, cancelled; the highest ``seq`` is
    its state and only submitted ones, ``docstatus = 1``, apply).
    ``opportunities``: ``(name, contact_by)``; ``permissions``: ``(name,
    user, allow, for_value)``. The successor also takes the leaver's role
    profile; the latest handover to a successor decides it.
    """
    sub = materialize(_submitted(handovers).where(F.col("docstatus") == 1))
    both = is_set("existing_sales_person") & is_set("new_sales_person")
    user_moves = sub.select(F.col("existing_user_id").alias("from_holder"), F.col("new_user_id").alias("to_holder"), "seq",
                            F.when(both, F.col("new_sales_person")).alias("label"))
    person_moves = sub.where(both).select(
        F.col("existing_sales_person").alias("from_holder"), F.col("new_sales_person").alias("to_holder"), "seq"
    )
    changes = _apply_moves(spark, user_moves, person_moves, leads, opportunities, users, permissions)
    profiles = (
        sub.where(is_set("existing_role_profile"))
        .groupBy(F.col("new_user_id").alias("name"))
        .agg(F.max_by(F.struct("existing_role_profile", "seq"), "seq").alias("p"))
        .join(users.select("name", F.col("role_profile_name").alias("old_value")), "name")
        .select(F.lit("app_user").alias("table_name"), "name", F.lit("role_profile_name").alias("column_name"),
                "old_value", F.col("p.existing_role_profile").alias("new_value"), F.col("p.seq").alias("decided_by"))
    )
    return changes.unionByName(profiles)


def ownership_handover_reversal(spark: SparkSession, handovers: DataFrame, leads: DataFrame,
                                opportunities: DataFrame, users: DataFrame,
                                permissions: DataFrame) -> DataFrame:
    """Changes that cancelling handovers makes: all the successor owns goes back to the leaver.

    A handover whose current state is cancelled (``docstatus = 2``) moves at
    the ``seq`` of that cancel. Leads are matched on their account manager
    by the successor's sales person. The role profile stays.
    """
    cancelled = materialize(_submitted(handovers).where(F.col("docstatus") == 2))
    both = is_set("existing_sales_person") & is_set("new_sales_person")
    user_moves = cancelled.select(F.col("new_user_id").alias("from_holder"),
                                  F.col("existing_user_id").alias("to_holder"), "seq",
                                  F.when(both, F.col("existing_sales_person")).alias("label"))
    person_moves = cancelled.where(both).select(
        F.col("new_sales_person").alias("from_holder"), F.col("existing_sales_person").alias("to_holder"), "seq"
    )
    return _apply_moves(spark, user_moves, person_moves, leads, opportunities, users, permissions)
