"""Every runnable job by name, with its DuckDB reference SQL where one exists.

Used by the command line runner and by the tests; each job takes
``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from . import helpdesk_jobs as hj
from . import target_jobs as tj
from . import sales_jobs as sj
from . import document_jobs as dj
from . import people_jobs as pj
from . import project_jobs as prj
from . import staff_jobs as sfj
from . import stream_jobs as stj
from . import batches as bt

JOBS = {
    "ticket_sla_report": hj.ticket_sla_report,
    "hr_ticket_sla_report": hj.hr_ticket_sla_report,
    "support_due_dates": hj.support_due_dates,
    "hr_due_dates": hj.hr_due_dates,
    "overdue_ticket_sweep": hj.overdue_ticket_sweep,
    "ticket_resolution_stamps": hj.ticket_resolution_stamps,
    "hold_violations": hj.hold_violations,
    "ticket_ingest": hj.ticket_ingest,
    "enrich_ticket_employees": hj.enrich_ticket_employees,
    "mirror_status_columns": hj.mirror_status_columns,
    "hierarchy_closure": tj.hierarchy_closure,
    "monthly_targets": tj.monthly_targets,
    "achieved_rollup": tj.achieved_rollup,
    "target_variance_report": tj.target_variance_report,
    "target_variance_current_month": tj.target_variance_current_month,
    "target_variance_summary": tj.target_variance_summary,
    "lead_totals_report": sj.lead_totals_report,
    "invoice_audit_report": sj.invoice_audit_report,
    "open_invoice_statements": sj.open_invoice_statements,
    "nest_order_lines": sj.nest_order_lines,
    "dormant_customer_sweep": sj.dormant_customer_sweep,
    "sales_owner_lookup": sj.sales_owner_lookup,
    "lead_owner_sync": sj.lead_owner_sync,
    "phone_number_allocation": sj.phone_number_allocation,
    "opportunity_quote_totals": sj.opportunity_quote_totals,
    "opportunity_conversion": sj.opportunity_conversion,
    "lost_quote_cascade": sj.lost_quote_cascade,
    "lead_followup_sync": sj.lead_followup_sync,
    "change_log_ingest": dj.change_log_ingest,
    "document_snapshot_merge": dj.document_snapshot_merge,
    "asset_custody": dj.asset_custody,
    "request_order_dates": dj.request_order_dates,
    "material_request_sla_report": dj.material_request_sla_report,
    "request_order_dates_after_cancel": dj.request_order_dates_after_cancel,
    "supplier_quote_comparison_report": dj.supplier_quote_comparison_report,
    "payment_register_report": dj.payment_register_report,
    "employee_birthdays": pj.employee_birthdays,
    "work_anniversaries": pj.work_anniversaries,
    "review_todos": pj.review_todos,
    "due_todos": sfj.due_todos,
    "asset_handover_drafts": sfj.asset_handover_drafts,
    "ticket_backlog": hj.ticket_backlog,
    "purchase_price_check": dj.purchase_price_check,
    "cash_forecast": sj.cash_forecast,
    "offboarding_gaps": sfj.offboarding_gaps,
    "enrich_staff_links": sfj.enrich_staff_links,
    "form_rule_audit": prj.form_rule_audit,
    "ticket_raisers": sfj.ticket_raisers,
    "probation_leave": pj.probation_leave,
    "first_year_leave": pj.first_year_leave,
    "monthly_leave": pj.monthly_leave,
    "yearly_leave": pj.yearly_leave,
    "loan_cap_violations": pj.loan_cap_violations,
    "apply_role_restrictions": pj.apply_role_restrictions,
    "rebuild_user_permissions": pj.rebuild_user_permissions,
    "blocked_modules": pj.blocked_modules,
    "task_progress": prj.task_progress,
    "unlink_removed_tasks": prj.unlink_removed_tasks,
    "customer_project_status": prj.customer_project_status,
    "weekly_overdue_tasks": prj.weekly_overdue_tasks,
    "backfill_project_tasks": prj.backfill_project_tasks,
    "sync_project_tasks": prj.sync_project_tasks,
    "project_defaults": prj.project_defaults,
    "failed_message_requeue": prj.failed_message_requeue,
    "clean_recipient_lists": prj.clean_recipient_lists,
    "daily_work_items": prj.daily_work_items,
    "daily_work_digest": prj.daily_work_digest,
    "constraint_violations": prj.constraint_violations,
    "derive_documents": prj.derive_documents,
    "stream_quote_totals": stj.stream_quote_totals,
    "stream_current_holder": stj.stream_current_holder,
    "stream_ticket_state": stj.stream_ticket_state,
    "stream_change_log_ingest": stj.stream_change_log_ingest,
    "event_digest": prj.event_digest,
    "daily_scheduled_run": bt.daily_scheduled_run,
    "sales_order_submit_cascade": bt.sales_order_submit_cascade,
    "notification_outbox": bt.notification_outbox,
    "mirror_document_columns": prj.mirror_document_columns,
    "lead_conversion_funnel": sj.lead_conversion_funnel,
    "document_status_periods": dj.document_status_periods,
    "stored_permission_sync": pj.stored_permission_sync,
    "expand_project_templates": prj.expand_project_templates,
    "ownership_handover": sfj.ownership_handover,
    "ownership_handover_reversal": sfj.ownership_handover_reversal,
    "meeting_invitations": sfj.meeting_invitations,
    "meeting_minutes": sfj.meeting_minutes,
}

REFERENCE_SQL = {
    "ticket_sla_report": hj.TICKET_SLA_REPORT_SQL,
    "hr_ticket_sla_report": hj.HR_TICKET_SLA_REPORT_SQL,
    "support_due_dates": hj.SUPPORT_DUE_DATES_SQL,
    "hr_due_dates": hj.HR_DUE_DATES_SQL,
    "overdue_ticket_sweep": hj.OVERDUE_TICKET_SWEEP_SQL,
    "ticket_resolution_stamps": hj.TICKET_RESOLUTION_STAMPS_SQL,
    "hold_violations": hj.HOLD_VIOLATIONS_SQL,
    "ticket_ingest": hj.TICKET_INGEST_SQL,
    "enrich_ticket_employees": hj.ENRICH_TICKET_EMPLOYEES_SQL,
    "mirror_status_columns": hj.MIRROR_STATUS_COLUMNS_SQL,
    "hierarchy_closure": tj.HIERARCHY_CLOSURE_SQL,
    "monthly_targets": tj.MONTHLY_TARGETS_SQL,
    "achieved_rollup": tj.ACHIEVED_ROLLUP_SQL,
    "target_variance_report": tj.TARGET_VARIANCE_REPORT_SQL,
    "target_variance_current_month": tj.TARGET_VARIANCE_CURRENT_MONTH_SQL,
    "target_variance_summary": tj.TARGET_VARIANCE_SUMMARY_SQL,
    "lead_totals_report": sj.LEAD_TOTALS_REPORT_SQL,
    "invoice_audit_report": sj.INVOICE_AUDIT_REPORT_SQL,
    "open_invoice_statements": sj.OPEN_INVOICE_STATEMENTS_SQL,
    "nest_order_lines": sj.NEST_ORDER_LINES_SQL,
    "dormant_customer_sweep": sj.DORMANT_CUSTOMER_SWEEP_SQL,
    "sales_owner_lookup": sj.SALES_OWNER_LOOKUP_SQL,
    "lead_owner_sync": sj.LEAD_OWNER_SYNC_SQL,
    "phone_number_allocation": sj.PHONE_NUMBER_ALLOCATION_SQL,
    "opportunity_quote_totals": sj.OPPORTUNITY_QUOTE_TOTALS_SQL,
    "opportunity_conversion": sj.OPPORTUNITY_CONVERSION_SQL,
    "lost_quote_cascade": sj.LOST_QUOTE_CASCADE_SQL,
    "lead_followup_sync": sj.LEAD_FOLLOWUP_SYNC_SQL,
    "change_log_ingest": dj.CHANGE_LOG_INGEST_SQL,
    "document_snapshot_merge": dj.DOCUMENT_SNAPSHOT_MERGE_SQL,
    "asset_custody": dj.ASSET_CUSTODY_SQL,
    "request_order_dates": dj.REQUEST_ORDER_DATES_SQL,
    "material_request_sla_report": dj.MATERIAL_REQUEST_SLA_REPORT_SQL,
    "request_order_dates_after_cancel": dj.REQUEST_ORDER_DATES_AFTER_CANCEL_SQL,
    "supplier_quote_comparison_report": dj.SUPPLIER_QUOTE_COMPARISON_REPORT_SQL,
    "payment_register_report": dj.PAYMENT_REGISTER_REPORT_SQL,
    "employee_birthdays": pj.EMPLOYEE_BIRTHDAYS_SQL,
    "work_anniversaries": pj.WORK_ANNIVERSARIES_SQL,
    "review_todos": pj.REVIEW_TODOS_SQL,
    "due_todos": sfj.DUE_TODOS_SQL,
    "asset_handover_drafts": sfj.ASSET_HANDOVER_DRAFTS_SQL,
    "ticket_backlog": hj.TICKET_BACKLOG_SQL,
    "purchase_price_check": dj.PURCHASE_PRICE_CHECK_SQL,
    "cash_forecast": sj.CASH_FORECAST_SQL,
    "offboarding_gaps": sfj.OFFBOARDING_GAPS_SQL,
    "enrich_staff_links": sfj.ENRICH_STAFF_LINKS_SQL,
    "form_rule_audit": prj.FORM_RULE_AUDIT_SQL,
    "ticket_raisers": sfj.TICKET_RAISERS_SQL,
    "probation_leave": pj.PROBATION_LEAVE_SQL,
    "first_year_leave": pj.FIRST_YEAR_LEAVE_SQL,
    "monthly_leave": pj.MONTHLY_LEAVE_SQL,
    "yearly_leave": pj.YEARLY_LEAVE_SQL,
    "loan_cap_violations": pj.LOAN_CAP_VIOLATIONS_SQL,
    "apply_role_restrictions": pj.APPLY_ROLE_RESTRICTIONS_SQL,
    "rebuild_user_permissions": pj.REBUILD_USER_PERMISSIONS_SQL,
    "blocked_modules": pj.BLOCKED_MODULES_SQL,
    "task_progress": prj.TASK_PROGRESS_SQL,
    "unlink_removed_tasks": prj.UNLINK_REMOVED_TASKS_SQL,
    "customer_project_status": prj.CUSTOMER_PROJECT_STATUS_SQL,
    "weekly_overdue_tasks": prj.WEEKLY_OVERDUE_TASKS_SQL,
    "failed_message_requeue": prj.FAILED_MESSAGE_REQUEUE_SQL,
    "clean_recipient_lists": prj.CLEAN_RECIPIENT_LISTS_SQL,
    "constraint_violations": prj.CONSTRAINT_VIOLATIONS_SQL,
    "stream_quote_totals": stj.STREAM_QUOTE_TOTALS_SQL,
    "stream_current_holder": stj.STREAM_CURRENT_HOLDER_SQL,
    "stream_ticket_state": stj.STREAM_TICKET_STATE_SQL,
    "stream_change_log_ingest": stj.STREAM_CHANGE_LOG_INGEST_SQL,
    "event_digest": prj.EVENT_DIGEST_SQL,
    "mirror_document_columns": prj.MIRROR_DOCUMENT_COLUMNS_SQL,
    "lead_conversion_funnel": sj.LEAD_CONVERSION_FUNNEL_SQL,
    "document_status_periods": dj.DOCUMENT_STATUS_PERIODS_SQL,
    "stored_permission_sync": pj.STORED_PERMISSION_SYNC_SQL,
    "expand_project_templates": prj.EXPAND_PROJECT_TEMPLATES_SQL,
}
