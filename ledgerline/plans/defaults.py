"""Default parameters of the runnable jobs.

Reports default to the whole span of the data (every row takes part);
day-based rules run for one business date; target reports for one fiscal
year. Callers pass their own values to the operators directly.
"""

# Whole history: the data runs from 2022 to the end of 2025, with some
# tickets resolved in early 2026.
REPORT_FROM = "2022-01-01"
REPORT_TO = "2026-12-31"

# Business date of the daily, monthly and yearly rules.
AS_OF = "2024-05-14"

# Fiscal year "2024" is calendar 2024.
FISCAL_YEAR = "2024"

# Business line of the weekly overdue-task digest: its project types.
BUSINESS_LINE = ("Managed Services", "Telephony")

# Types that a project may have.
PROJECT_TYPES = ("Managed Services", "Telephony", "Cloud")

# HR roles whose holders keep no Employee permissions.
HR_ROLES = ("HR User", "HR Manager")

HEAD_OFFICE_BRANCH = "Headquarters"

ORGANISATION = "Example Org"

# Target reports: period cut, measure and the item group of the summary.
PERIOD = "Quarterly"
TARGET_ON = "Amount"
SUMMARY_ITEM_GROUP = "All Item Groups"

# Day of the payment register.
PAYMENT_DATE = "2024-11-26"

# Copied on Saturday digests when an employee's manager is missing or has left.
DIGEST_FALLBACK_CC = "operations@example.test"
