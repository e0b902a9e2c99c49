"""The eight stored models, in the order a full build runs them.

Each builder takes a ``Warehouse`` and returns the model's DataFrame; the
warehouse stores it, and models that read another model read its stored copy
(the monthly overview reads the stored ledger, the risk segments read the
stored health scores).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlens.plans.cohorts import build_cohort_retention
from ledgerlens.plans.health import build_churn_risk_segments, build_customer_health_scores
from ledgerlens.plans.ledger import build_mrr_movement_report
from ledgerlens.plans.overview import build_monthly_revenue_overview
from ledgerlens.plans.profiles import (
    build_customer_overview,
    build_invoice_details,
    build_subscription_details,
)
from ledgerlens.warehouse import Warehouse

# Dependency order: the ledger before the overview, health before risk.
MODEL_ORDER: tuple[str, ...] = (
    "customer_overview",
    "subscription_details",
    "invoice_details",
    "mrr_movement_report",
    "monthly_revenue_overview",
    "cohort_retention",
    "customer_health_scores",
    "churn_risk_segments",
)

#: Models stored with the month of a column, so that a refresh replaces single months.
BY_MONTH = {"mrr_movement_report": "month", "invoice_details": "billing_period_start"}

MODEL_BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "customer_overview": build_customer_overview,
    "subscription_details": build_subscription_details,
    "invoice_details": build_invoice_details,
    "mrr_movement_report": build_mrr_movement_report,
    "monthly_revenue_overview": build_monthly_revenue_overview,
    "cohort_retention": build_cohort_retention,
    "customer_health_scores": build_customer_health_scores,
    "churn_risk_segments": build_churn_risk_segments,
}
