"""Entitlements: user permissions implied by role restrictions, and blocked modules.

These compute entitlement tables; they do not enforce access. ``role_grant``
is a configuration table (a few rows per role). Its restriction and module
rows are broadcast to the user side, which grows with the number of users,
once a bounded count has shown they are small; otherwise the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BUILT_IN_USERS = ("Administrator", "Guest")

# Modules every user can be blocked from besides those named in module grants.
EXTRA_MODULES = (
    "Help", "Users and Permissions", "Leaderboard", "Getting Started", "Settings", "Customization", "dashboard",
    "Marketplace",
)

PERMISSION_COLUMNS = ["user", "allow", "for_value", "is_default", "apply_to_all_doctypes", "applicable_for",
                      "hide_descendants"]


def _restrictions(role_grants: DataFrame) -> DataFrame:
    return role_grants.where(F.col("kind") == "restriction").select(
        "role", "allow", "for_value", "is_default", "apply_to_all_doctypes", "applicable_for", "hide_descendants"
    )


def user_roles(users: DataFrame) -> DataFrame:
    """``(user, role)``: each user's distinct current roles."""
    return users.select(F.col("name").alias("user"), F.explode(F.array_distinct("roles")).alias("role"))


def implied_permissions(holders: DataFrame, role_grants: DataFrame, employees: DataFrame) -> DataFrame:
    """Permissions that restrictions give to ``(user, role)`` holders.

    ``for_value`` is the user's employee for ``allow = Employee`` (no row if
    the user has none), the user for ``allow = User``, else the grant's own
    value. Distinct over the seven columns, NULLs equal.
    """
    perms = holders.join(_restrictions(role_grants), "role")
    emp = employees.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("user"), F.col("name").alias("_emp"))
    perms = perms.join(emp, "user", "left")
    value = (
        F.when(F.col("allow") == "Employee", F.col("_emp"))
        .when(F.col("allow") == "User", F.col("user"))
        .otherwise(F.col("for_value"))
    )
    perms = perms.where((F.col("allow") != "Employee") | F.col("_emp").isNotNull() | F.col("allow").isNull())
    return perms.withColumn("for_value", value).select(*PERMISSION_COLUMNS).distinct()


def apply_role_restrictions(role_grants: DataFrame, users: DataFrame, employees: DataFrame) -> DataFrame:
    """Each restriction for every enabled holder of its role, built-in accounts excepted."""
    holders = user_roles(users.where((F.col("enabled") == 1) & ~F.col("name").isin(*BUILT_IN_USERS)))
    return implied_permissions(holders, role_grants, employees)


def changed_role_users(users: DataFrame) -> DataFrame:
    """Users (built-in accounts excepted) whose distinct sorted roles differ from their previous ones."""
    now = F.array_sort(F.array_distinct("roles"))
    before = F.array_sort(F.array_distinct("previous_roles"))
    return users.where(~F.col("name").isin(*BUILT_IN_USERS) & (F.col("previous_roles").isNull() | (now != before)))


def rebuild_user_permissions(users: DataFrame, role_grants: DataFrame, employees: DataFrame,
                             hr_roles=("HR User", "HR Manager")) -> DataFrame:
    """Replacement permissions for users whose roles changed.

    A holder of any HR role keeps no Employee permission; the exemption is
    applied after every restriction is resolved on its own.
    """
    changed = changed_role_users(users).withColumn(
        "_hr", F.arrays_overlap(F.col("roles"), F.array(*[F.lit(r) for r in hr_roles]))
    )
    perms = implied_permissions(user_roles(changed), role_grants, employees)
    hr_users = changed.where(F.coalesce("_hr", F.lit(False))).select(F.col("name").alias("user"))
    employee_perms = perms.where(F.col("allow") == "Employee").join(hr_users, "user", "left_anti")
    return perms.where(~(F.col("allow") == "Employee") | F.col("allow").isNull()).unionByName(employee_perms)


def synced_permissions(stored: DataFrame, users: DataFrame, role_grants: DataFrame, employees: DataFrame,
                       hr_roles=("HR User", "HR Manager")) -> DataFrame:
    """The stored permissions once those of users with changed roles are replaced.

    All rows of changed users go, also those entered by hand; the ones that
    their roles imply are added without a name. Other rows stay as they are.
    """
    changed = changed_role_users(users).select(F.col("name").alias("user"))
    new = rebuild_user_permissions(users, role_grants, employees, hr_roles)
    return stored.join(changed, "user", "left_anti").select("name", *PERMISSION_COLUMNS).unionByName(
        new.withColumn("name", F.lit(None).cast("string")))


def users_lacking_employee(users: DataFrame, role_grants: DataFrame, employees: DataFrame) -> DataFrame:
    """Violations: changed users whose roles need an Employee permission but who have no employee."""
    changed = changed_role_users(users)
    needs = user_roles(changed).join(_restrictions(role_grants).where(F.col("allow") == "Employee"), "role", "left_semi")
    emp = employees.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("user"))
    return needs.select("user").distinct().join(emp, "user", "left_anti").select(
        F.lit("app_user").alias("table_name"), F.col("user").alias("name"), F.lit("missing_employee").alias("rule"),
        F.lit("roles need an Employee permission").alias("detail"),
    )


def blocked_modules(users: DataFrame, role_grants: DataFrame, extra_modules=EXTRA_MODULES) -> DataFrame:
    """Per user, the modules none of their roles allows.

    The module list is a scalar subquery (one array, computed once), so no
    join pairs users with modules; each user's row subtracts its allowed
    modules from that array and explodes the rest.
    """
    grants = role_grants.where(F.col("kind") == "module").select("role", "module")
    all_modules = grants.select(
        F.array_union(F.collect_set("module"), F.array(*[F.lit(m) for m in extra_modules]))
    ).scalar()
    people = users.where(~F.col("name").isin(*BUILT_IN_USERS))
    allowed = (
        user_roles(people).join(grants, "role")
        .groupBy("user").agg(F.collect_set("module").alias("allowed"))
    )
    return (
        people.select(F.col("name").alias("user"))
        .join(allowed, "user", "left")
        .select("user", F.explode(F.array_except(all_modules, F.coalesce("allowed", F.array().cast("array<string>"))))
                .alias("module"))
    )
