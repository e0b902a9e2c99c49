"""Every job of the library as a function of (spark, source_dir).

``source_dir`` holds the twelve raw exports, one ``<table>.parquet`` each. All
jobs over the same folder in one Spark session share one ``Warehouse``: the
raw exports are loaded once into clean tables and each model is stored once,
and every report reads the stored tables. ``load_raw_tables`` and ``build_all``
always run anew.

Jobs take ``source_format="csv"`` for CSV exports, and pass further keyword
arguments on to their report, such as ``start_month`` and ``end_month`` of
``waterfall_totals``, ``period`` of ``cohort_snapshot`` or ``segment`` and
``risk_tier`` of ``account_drilldown``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import build, channels, churn, cohorts, customer_history as customers, forecast, health_reports, history, leakage, load, migrations, operations
from ledgerlens.plans import quality, raw_profile, receivables, recognition, reconcile
from ledgerlens.plans import revenue_reports as rev
from ledgerlens.plans.ledger import active_months as _active_months
from ledgerlens.plans.ledger import shared_snapshot
from ledgerlens.streaming import payment_alerts, usage_rollup
from ledgerlens.warehouse import run_anew, warehouse_for

Job = Callable[..., DataFrame]


def _job(fn: Callable[..., DataFrame], doc: str) -> Job:
    def run(spark: SparkSession, source_dir: str, source_format: str = "parquet", **options) -> DataFrame:
        return fn(warehouse_for(spark, source_dir, source_format=source_format), **options)

    run.__doc__ = doc
    return run


def _model(name: str, doc: str) -> Job:
    return _job(lambda wh: wh.model(name), doc)


# ---------------------------------------------------------------- load
def load_raw_tables(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> DataFrame:
    """Load the twelve raw tables anew; rows read, loaded and quarantined per table."""
    return run_anew(spark, source_dir, load.load_raw_tables, source_format)


def load_csv_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the twelve CSV exports anew; rows read, loaded, quarantined and unreadable per table."""
    return run_anew(spark, source_dir, load.load_csv_exports, "csv")


def unreadable_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of CSV exports that cannot be read, with their text and what is wrong."""
    return load.unreadable_rows(warehouse_for(spark, source_dir, source_format="csv"))


ingest_quarantine = _job(load.ingest_quarantine, "Every rejected raw row with the first rule it breaks.")
ingest_dedup = _job(load.ingest_dedup, "Rows read and kept per table after dropping repeated keys.")
raw_row_counts = _job(load.raw_row_counts, "Rows of each clean table.")

# -------------------------------------------------------------- models
customer_overview = _model("customer_overview", "One profile row per live customer.")
subscription_details = _model("subscription_details", "Every subscription with context and type.")
invoice_details = _model("invoice_details", "Every invoice of a live customer with payment state.")
mrr_movement_report = _model("mrr_movement_report", "The monthly revenue ledger.")
monthly_revenue_overview = _model("monthly_revenue_overview", "Monthly MRR, bridge, retention and churn.")
cohort_retention = _model("cohort_retention", "Acquisition cohorts and their monthly retention.")
customer_health_scores = _model("customer_health_scores", "Weighted health score per active customer.")
churn_risk_segments = _model("churn_risk_segments", "Risk tier, flags and action per scored customer.")
active_months = _job(_active_months, "Every core subscription expanded into its covered months.")
mrr_monthly_snapshot = _job(shared_snapshot, "The subscription that defines each customer-month's MRR.")


def build_all(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> DataFrame:
    """Build all eight models anew from the clean tables; row count per model."""
    return run_anew(spark, source_dir, build.build_all, source_format, keep_loaded=True)


model_row_counts = _job(build.model_row_counts, "Row count of every stored model.")

# ------------------------------------------------------------- revenue
kpi_latest = _job(rev.kpi_latest, "Latest month's KPIs and their change.")
revenue_trend = _job(rev.revenue_trend, "Monthly revenue series.")
mrr_yoy_growth = _job(rev.mrr_yoy_growth, "Year-over-year MRR growth of the latest month.")
retention_compounded = _job(rev.retention_compounded, "Mean and 12-month compounded NRR and GRR.")
avg_churn_rate = _job(rev.avg_churn_rate, "Mean monthly customer churn rate.")
mrr_by_segment = _job(rev.mrr_by_segment, "Monthly MRR per segment, long form.")
latest_months = _job(rev.latest_months, "Snapshot of the three latest months.")
waterfall_totals = _job(rev.waterfall_totals, "MRR bridge totals over the month range.")
waterfall_series = _job(rev.waterfall_series, "Signed monthly MRR bridge, long form.")
customer_movement = _job(rev.customer_movement, "Customers gained and lost per month.")
waterfall_detail = _job(rev.waterfall_detail, "Monthly MRR bridge table, newest first.")
churn_by_segment = _job(rev.churn_by_segment, "Churn per month and segment.")
churn_trend = _job(rev.churn_trend, "Monthly churn series.")
churned_accounts_top = _job(rev.churned_accounts_top, "The twenty largest churn events.")
churn_kpis = _job(rev.churn_kpis, "Churn headline figures.")
churn_segment_pivot = _job(rev.churn_segment_pivot, "MRR lost per month and segment, wide.")
churn_by_industry = _job(rev.churn_by_industry, "Top ten industries by MRR lost.")
churn_segment_stats = _job(rev.churn_segment_stats, "Churn events and loss per segment with shares.")
movement_distribution = _job(rev.movement_distribution, "Ledger rows per movement type.")
revenue_churn_rate = _job(rev.revenue_churn_rate, "Monthly revenue churn rate.")
nrr_by_segment = _job(rev.nrr_by_segment, "Monthly NRR, GRR and churn rate per segment.")
ltv_by_segment = _job(rev.ltv_by_segment, "Customer lifetime value per segment and overall.")

# -------------------------------------------------------------- cohorts
cohort_triangle = _job(cohorts.cohort_triangle, "Cohort retention triangle, wide.")
cohort_kpis = _job(cohorts.cohort_kpis, "Cohort headline figures.")
cohort_curve = _job(cohorts.cohort_curve, "Mean retention per period.")
cohort_sizes = _job(cohorts.cohort_sizes, "Customers per monthly cohort.")
cohort_snapshot = _job(cohorts.cohort_snapshot, "Retention of every cohort at one period, banded.")
cohort_sample = _job(cohorts.cohort_sample, "The six earliest cohorts at months 0, 3, 6, 12.")
cohort_by_segment = _job(cohorts.cohort_by_segment, "Cohort retention per segment.")

# --------------------------------------------------------------- health
risk_tier_counts = _job(health_reports.risk_tier_counts, "Accounts per risk tier.")
risk_mrr_alert = _job(health_reports.risk_mrr_alert, "High-risk accounts and their MRR.")
risk_distribution = _job(health_reports.risk_distribution, "Accounts and MRR per tier in severity order.")
health_kpis = _job(health_reports.health_kpis, "Health headline figures.")
health_histogram = _job(health_reports.health_histogram, "Health scores in twenty bins.")
health_vs_mrr = _job(health_reports.health_vs_mrr, "Health against MRR per account.")
account_drilldown = _job(health_reports.account_drilldown, "Enterprise accounts, lowest health first.")
account_vs_average = _job(health_reports.account_vs_average, "Component scores next to the population mean.")
at_risk_accounts = _job(health_reports.at_risk_accounts, "High and critical accounts with flags and action.")

# ---------------------------------------------------------- raw profile
subscription_status_counts = _job(raw_profile.subscription_status_counts, "Subscriptions per status.")
active_mrr_by_segment = _job(raw_profile.active_mrr_by_segment, "Active subscriptions and MRR per segment.")
active_mrr_total = _job(raw_profile.active_mrr_total, "Total MRR and ARR of active subscriptions.")
invoice_status_share = _job(raw_profile.invoice_status_share, "Invoices per status with share.")
customer_segment_counts = _job(raw_profile.customer_segment_counts, "Customers per segment.")
date_ranges = _job(raw_profile.date_ranges, "First and last signup and invoice month.")
ever_canceled_by_segment = _job(raw_profile.ever_canceled_by_segment, "Share of customers ever canceled.")
mrr_by_plan = _job(raw_profile.mrr_by_plan, "Active subscriptions and MRR per plan and interval.")
subscription_events = _job(raw_profile.subscription_events, "Subscription event summary.")
payment_health_summary = _job(raw_profile.payment_health_summary, "Payment and invoice rates.")
ticket_priority_share = _job(raw_profile.ticket_priority_share, "Tickets per priority with share.")
usage_by_churn = _job(raw_profile.usage_by_churn, "Usage of churned versus retained customers.")
payment_failure_by_churn = _job(raw_profile.payment_failure_by_churn, "Payment failure rate by churn label.")

# -------------------------------------------------------------- quality
dq_movement = _job(quality.dq_movement, "Invariant checks on the ledger.")
dq_monthly = _job(quality.dq_monthly, "Invariant checks on the monthly overview.")
dq_cohort = _job(quality.dq_cohort, "Invariant checks on cohort retention.")
dq_health = _job(quality.dq_health, "Invariant checks on health scores.")
dq_risk = _job(quality.dq_risk, "Invariant checks on risk segments.")
dq_fk = _job(quality.dq_fk, "Orphan references in the raw tables.")
dq_business = _job(quality.dq_business, "Billing business-rule violations in the raw tables.")
dq_domains = _job(quality.dq_domains, "Out-of-domain and missing values in the raw tables.")
dq_duplicates = _job(quality.dq_duplicates, "Repeated primary keys in the raw tables.")
dq_signal = _job(quality.dq_signal, "Churned customers use less and fail more payments.")
validate_analytics = _job(quality.validate_analytics, "All model checks with pass flags.")
validate_raw = _job(quality.validate_raw, "All raw checks with pass flags.")

# ---------------------------------------------------------------- other
invoice_reconcile = _job(reconcile.invoice_reconcile, "Invoice fields that differ from their repricing.")
health_history = _job(history.health_history, "Health score and tier of each account as of every month.")
tier_alerts = _job(history.tier_alerts, "Accounts whose risk tier changed from one month to the next.")
stream_usage_rollup = _job(usage_rollup.stream_usage_rollup, "Usage reports rolled up per month and product as they stream in.")
quarantine_summary = _job(operations.quarantine_summary, "Rejected raw rows per table and reason.")
payment_recovery = _job(operations.payment_recovery, "Failed payments later recovered, per month and method.")
discount_cost_by_month = _job(operations.discount_cost_by_month, "Discounts granted per billing month and discount type.")
seat_utilization = _job(operations.seat_utilization, "Seats paid for against active users per customer and month.")
revenue_recognition = _job(recognition.revenue_recognition, "Earned and deferred revenue of every invoice per month.")
recognized_by_month = _job(recognition.recognized_by_month, "Earned and deferred revenue per month.")
plan_migration_matrix = _job(migrations.plan_migration_matrix, "Customers who move from one core plan to another each month.")
addon_mrr_movement = _job(migrations.addon_mrr_movement, "The monthly revenue ledger of add-on products.")
addon_mrr_bridge = _job(migrations.addon_mrr_bridge, "Change of add-on revenue per month and type of movement.")
payment_failure_alerts = _job(payment_alerts.payment_failure_alerts, "Accounts whose payments keep failing, from payments as they stream in.")
churn_signal_lift = _job(churn.churn_signal_lift, "How much more often customers churn after each warning sign.")
churn_prediction = _job(churn.churn_prediction, "Each paying customer's probability of churning next month.")
churn_quality = _job(churn.churn_quality, "How churn predictions did on months that are over.")
receivables_aging = _job(receivables.receivables_aging, "What each customer owes at every month's end, by how long it is overdue.")
revenue_leakage = _job(leakage.revenue_leakage, "Periods never invoiced, invoices after cancellation and charges missing from invoices.")
leakage_summary = _job(leakage.leakage_summary, "Billing issues per kind and month, with the dollars at stake.")
paid_value_by_channel = _job(channels.paid_value_by_channel, "What customers of each acquisition channel have paid per month since signup.")
customer_history = _job(customers.customer_history, "Every state of each customer record with the time it was valid.")
mrr_forecast = _job(forecast.mrr_forecast, "Expected revenue of the coming year per segment, and how last year's forecast did.")
forecast_error = _job(forecast.forecast_error, "Mean error of last year's revenue forecast per segment.")
