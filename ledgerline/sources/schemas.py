"""Declared schemas of the ERP tables.

Reading with a declared schema skips Parquet schema inference (a Spark job
per table read that opens file footers) and pins the column types the
operators rely on: a file whose column type drifts fails at read time
instead of computing with a silently different type. Columns missing
from a file read as NULL; extra columns in a file are not read.
"""

from __future__ import annotations

# Column names and types of each table, one column per line.
TABLE_SCHEMAS = {
    "erp_customer": ",".join([
        "name STRING",
        "customer_name STRING",
        "customer_group STRING",
        "territory STRING",
        "disabled INT",
        "customer_status STRING",
        "creation TIMESTAMP_NTZ",
        "modified TIMESTAMP_NTZ",
    ]),
    "employee": ",".join([
        "name STRING",
        "employee_name STRING",
        "status STRING",
        "user_id STRING",
        "company_email STRING",
        "reports_to STRING",
        "company STRING",
        "branch STRING",
        "department STRING",
        "designation STRING",
        "date_of_birth DATE",
        "date_of_joining DATE",
        "probation_end_date DATE",
        "base_salary DECIMAL(18,6)",
        "creation TIMESTAMP_NTZ",
        "modified TIMESTAMP_NTZ",
    ]),
    "app_user": ",".join([
        "name STRING",
        "full_name STRING",
        "email STRING",
        "enabled INT",
        "user_type STRING",
        "role_profile_name STRING",
        "roles ARRAY<STRING>",
        "previous_roles ARRAY<STRING>",
        "modified TIMESTAMP_NTZ",
    ]),
    "role_grant": ",".join([
        "name STRING",
        "kind STRING",
        "role STRING",
        "allow STRING",
        "for_value STRING",
        "is_default INT",
        "apply_to_all_doctypes INT",
        "applicable_for STRING",
        "hide_descendants INT",
        "module STRING",
    ]),
    "holiday": ",".join([
        "name STRING",
        "company STRING",
        "holiday_list STRING",
        "holiday_date DATE",
        "description STRING",
    ]),
    "tree_node": ",".join([
        "name STRING",
        "tree STRING",
        "parent_node STRING",
        "lft BIGINT",
        "rgt BIGINT",
        "is_group INT",
        "employee STRING",
        "distribution_id STRING",
        "distribution ARRAY<STRUCT<"
        "idx: INT, "
        "fiscal_year: STRING, "
        "month: STRING, "
        "percentage_allocation: DECIMAL(9,6)>>",
        "targets ARRAY<STRUCT<"
        "idx: INT, "
        "fiscal_year: STRING, "
        "item_group: STRING, "
        "target_qty: DECIMAL(18,6), "
        "target_amount: DECIMAL(18,6)>>",
    ]),
    "ticket": ",".join([
        "name STRING",
        "desk STRING",
        "subject STRING",
        "customer STRING",
        "company STRING",
        "engineer_group STRING",
        "issue_level STRING",
        "assigned_to STRING",
        "status STRING",
        "raised_by STRING",
        "employee STRING",
        "opening_date DATE",
        "opening_time STRING",
        "due_date STRING",
        "expected_end_date DATE",
        "resolution_date TIMESTAMP_NTZ",
        "creation TIMESTAMP_NTZ",
        "modified TIMESTAMP_NTZ",
        "docstatus INT",
    ]),
    "crm_lead": ",".join([
        "name STRING",
        "lead_name STRING",
        "company_name STRING",
        "status STRING",
        "lead_type STRING",
        "sales_person STRING",
        "sales_account_manager STRING",
        "lead_owner STRING",
        "contact_by STRING",
        "contact_date TIMESTAMP_NTZ",
        "creation TIMESTAMP_NTZ",
        "modified TIMESTAMP_NTZ",
    ]),
    "sales_order": ",".join([
        "name STRING",
        "customer STRING",
        "status STRING",
        "docstatus INT",
        "transaction_date DATE",
        "contract_start_date DATE",
        "contract_end_date DATE",
        "project_type STRING",
        "currency STRING",
        "grand_total DECIMAL(18,6)",
        "sales_team ARRAY<STRUCT<idx: INT, sales_person: STRING, allocated_percentage: DECIMAL(9,6)>>",
        "payment_schedule ARRAY<STRUCT<idx: INT, due_date: DATE, payment_amount: DECIMAL(18,6)>>",
        "call_routing ARRAY<STRUCT<idx: INT, did_no: STRING, call_center_number: STRING>>",
        "creation TIMESTAMP_NTZ",
        "modified TIMESTAMP_NTZ",
    ]),
    "sales_order_line": ",".join([
        "parent STRING",
        "idx INT",
        "item_code STRING",
        "item_name STRING",
        "item_group STRING",
        "stock_qty DECIMAL(18,6)",
        "base_net_amount DECIMAL(18,6)",
        "prevdoc_docname STRING",
    ]),
    "sales_invoice": ",".join([
        "name STRING",
        "customer STRING",
        "sales_order STRING",
        "status STRING",
        "docstatus INT",
        "posting_date DATE",
        "due_date DATE",
        "currency STRING",
        "rounded_total DECIMAL(18,6)",
        "outstanding_amount DECIMAL(18,6)",
        "dont_send_email INT",
        "notification_mail STRING",
        "contact_email STRING",
        "contact_display STRING",
        "subscriptions ARRAY<STRUCT<subscription: STRING, next_schedule_date: DATE>>",
    ]),
    "doc_change": ",".join([
        "seq BIGINT",
        "event_time TIMESTAMP",
        "table_name STRING",
        "name STRING",
        "action STRING",
        "actor STRING",
        "docstatus INT",
        "status STRING",
        "kind STRING",
        "party_type STRING",
        "party STRING",
        "link_type STRING",
        "link_name STRING",
        "doc_date DATE",
        "amount DECIMAL(18,6)",
        "contact_by STRING",
        "contact_date TIMESTAMP_NTZ",
        "note STRING",
        "lines ARRAY<STRUCT<"
        "idx: INT, "
        "item_code: STRING, "
        "item_name: STRING, "
        "link_name: STRING, "
        "qty: DECIMAL(18,6), "
        "rate: DECIMAL(18,6), "
        "title: STRING, "
        "status: STRING, "
        "start_date: DATE, "
        "end_date: DATE, "
        "task_id: STRING, "
        "assigned_to: STRING, "
        "description: STRING>>",
    ]),
}
