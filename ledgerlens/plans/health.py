"""Customer health scores, churn-risk segments and the monthly health history.

Five component scores, each clamped to 0–100:

* usage (30%): activity = sessions + api_calls/10 averaged over usage rows with
  both values; recent = the 3 months up to the reference month R, prior = the
  3 months before. No recent activity 20; no prior, or prior 0 with recent > 0,
  65; prior 0 30; recent ≥ prior 75 + 25·min(1, recent/prior − 1); else
  75·recent/prior.
* payment (25%): invoices of the last 6 months; none 80, else
  100 − floor(100·unpaid/all), unpaid = status not paid or void.
* support (20%): tickets opened in the last 90 days; 100 − 25·open
  high/critical − 10·high/critical − 3·all.
* tenure (15%): 5 per whole month since the first core start.
* feature (10%): 4 × recent average of features_used_count; none 0.

Scores are exact fractions of integers: activity is summed as
10·sessions + api_calls, so recent/prior = (Σr·n_p)/(n_r·Σp) without any
rounding. Displayed scores and the weighted health score are rounded half up to
one decimal from those fractions, so ties at x.x5 always round the same way.

Plan: the population (latest active core subscription per customer, via
``max_by``), first start, usage, invoices and tickets are each one
``groupBy(customer_id)`` with conditional sums — partial aggregation on the map
side, so a customer holding a large share of the invoices collapses early —
then left joins on customer_id between one-row-per-customer tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import EXACT, divide_rounded, usd, utc_midnight, whole_months
from ledgerlens.operators.joins import join_shuffled
from ledgerlens.plans.ledger import core_subscriptions, horizon_month, latest_active
from ledgerlens.warehouse import Warehouse

TIER_ORDER = ("critical", "high", "medium", "low", "champion")

# Recommended action per risk tier (exact text shown to account managers).
RECOMMENDED_ACTIONS = {
    "critical": "Immediate CSM escalation — potential churn within 30 days",
    "high": "Schedule executive business review this month",
    "medium": "CSM check-in + feature adoption guidance",
    "low": "Quarterly review — look for expansion opportunity",
    "champion": "Upsell / case study / referral candidate",
}

HEALTH_COLUMNS = [
    "customer_id",
    "company_name",
    "segment",
    "industry",
    "plan_name",
    "billing_interval",
    "mrr_usd",
    "usage_score",
    "payment_score",
    "support_score",
    "tenure_score",
    "feature_score",
    "health_score",
    "tenure_months",
]


def reference_month(wh: Warehouse) -> dt.date:
    """R: the greatest clean usage month (even if it is not a first of month); without usage data, the ledger's last month."""

    full = wh.full

    def compute() -> dt.date:
        latest = full.clean("product_usage").agg(F.max("month").alias("m")).first()["m"]
        return latest or horizon_month(full)

    return full.scalar("reference_month", compute)


# ---------------------------------------------------------------- inputs


def usage_sums(usage: DataFrame, recent: Column, prior: Column, keys: list[str]) -> DataFrame:
    """Activity and feature sums of the recent and prior windows per ``keys``."""
    both = F.col("sessions_count").isNotNull() & F.col("api_calls").isNotNull()
    activity10 = F.col("sessions_count").cast("long") * 10 + F.col("api_calls").cast("long")
    feat = F.col("features_used_count")
    return usage.groupBy(*keys).agg(
        F.sum(F.when(recent & both, activity10)).alias("recent_sum"),
        F.count_if(recent & both).alias("recent_n"),
        F.sum(F.when(prior & both, activity10)).alias("prior_sum"),
        F.count_if(prior & both).alias("prior_n"),
        F.sum(F.when(recent & feat.isNotNull(), feat.cast("long"))).alias("feature_sum"),
        F.count_if(recent & feat.isNotNull()).alias("feature_n"),
    )


def invoice_counts(invoices: DataFrame, keys: list[str]) -> DataFrame:
    unpaid = ~F.col("status").isin("paid", "void")
    return invoices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoices_n"), F.count_if(unpaid).alias("unpaid_n")
    )


def ticket_counts(tickets: DataFrame, keys: list[str]) -> DataFrame:
    high = F.col("priority").isin("high", "critical")
    still_open = F.col("status").isNotNull() & ~F.col("status").isin("resolved", "closed")
    return tickets.groupBy(*keys).agg(
        F.count_if(high & still_open).alias("open_high_n"),
        F.count_if(high).alias("high_n"),
        F.count(F.lit(1)).alias("tickets_n"),
    )


# ---------------------------------------------------------------- scoring


def _x(c: Column) -> Column:
    return c.cast(EXACT)


def usage_fraction() -> tuple[Column, Column]:
    """Usage score as (numerator, denominator) from the window sums."""
    rn, rs = F.coalesce(F.col("recent_n"), F.lit(0)), F.col("recent_sum")
    pn, ps = F.coalesce(F.col("prior_n"), F.lit(0)), F.col("prior_sum")
    a = _x(rs) * _x(pn)  # recent/prior = a / b
    b = _x(rn) * _x(ps)
    num = (
        F.when(rn == 0, F.lit(20))
        .when(pn == 0, F.lit(65))
        .when((ps == 0) & (rs > 0), F.lit(65))
        .when(ps == 0, F.lit(30))
        .when(a >= b * 2, F.lit(100))
        .when(a >= b, b * 50 + a * 25)
        .otherwise(a * 75)
    )
    den = F.when((rn == 0) | (pn == 0) | (ps == 0) | (a >= b * 2), F.lit(1)).otherwise(b)
    # Clamp to [0, 100]: only the last branch can leave the range (negative activity).
    num = F.when(_x(num) < 0, F.lit(0)).otherwise(num)
    return _x(num), _x(den)


def feature_fraction() -> tuple[Column, Column]:
    n, s = F.coalesce(F.col("feature_n"), F.lit(0)), F.col("feature_sum")
    num = F.when(n == 0, F.lit(0)).otherwise(F.least(F.greatest(_x(s) * 4, _x(F.lit(0))), _x(n) * 100))
    den = F.when(n == 0, F.lit(1)).otherwise(n)
    return _x(num), _x(den)


def clamp(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0)), F.lit(100))


def payment_points() -> Column:
    total = F.coalesce(F.col("invoices_n"), F.lit(0))
    unpaid = F.coalesce(F.col("unpaid_n"), F.lit(0))
    return clamp(
        F.when(total == 0, F.lit(80)).otherwise(
            F.lit(100) - F.floor(_x(unpaid) * 100 / _x(total)).cast("long")
        )
    ).cast("long")


def support_points() -> Column:
    o = F.coalesce(F.col("open_high_n"), F.lit(0))
    h = F.coalesce(F.col("high_n"), F.lit(0))
    a = F.coalesce(F.col("tickets_n"), F.lit(0))
    return clamp(F.lit(100) - o * 25 - h * 10 - a * 3).cast("long")


def tenure_points() -> Column:
    return clamp(F.col("tenure_months") * 5).cast("long")


def one_decimal(num: Column, den: Column) -> Column:
    """num/den rounded half up to one decimal, as a double."""
    return divide_rounded(num, den, 10).cast("double") / F.lit(10.0)


def scored(inputs: DataFrame) -> DataFrame:
    """Add the five component scores and the health score (all rounded to 0.1).

    ``inputs`` carries the window sums, invoice and ticket counts and
    ``tenure_months`` per row.
    """
    un, ud = usage_fraction()
    fn, fd = feature_fraction()
    p, s, t = payment_points(), support_points(), tenure_points()
    # health·20 = 6u + 5p + 4s + 3t + 2f, so health·10 = num / (2·ud·fd)
    num = un * fd * 6 + (_x(p) * 5 + _x(s) * 4 + _x(t) * 3) * ud * fd + fn * ud * 2
    den = ud * fd * 2
    return inputs.select(
        "*",
        one_decimal(un, ud).alias("usage_score"),
        p.cast("double").alias("payment_score"),
        s.cast("double").alias("support_score"),
        t.cast("double").alias("tenure_score"),
        one_decimal(fn, fd).alias("feature_score"),
        (divide_rounded(num, den, 1).cast("double") / F.lit(10.0)).alias("health_score"),
    )


# ----------------------------------------------------------------- models


def build_customer_health_scores(wh: Warehouse) -> DataFrame:
    R = reference_month(wh)
    core = core_subscriptions(wh)
    r = F.lit(R)
    first_start = core.groupBy("customer_id").agg(F.min("started_at").alias("first_start"))
    usage = wh.clean("product_usage").where(F.col("month") > F.add_months(r, -6))
    recent = F.col("month") > F.add_months(r, -3)
    prior = (F.col("month") > F.add_months(r, -6)) & (F.col("month") <= F.add_months(r, -3))
    invoices = wh.clean("invoices").where(F.col("billing_period_start") > F.add_months(r, -6))
    since = utc_midnight(F.lit(R - dt.timedelta(days=90)))
    tickets = wh.clean("support_tickets").where(F.col("opened_at") > since)
    inputs = (
        latest_active(core).join(first_start, "customer_id", "left")
        .join(usage_sums(usage, recent, prior, ["customer_id"]), "customer_id", "left")
        .join(invoice_counts(invoices, ["customer_id"]), "customer_id", "left")
        .join(ticket_counts(tickets, ["customer_id"]), "customer_id", "left")
        .withColumn("tenure_months", whole_months(F.col("first_start"), r))
    )
    names = wh.clean("customers").select("customer_id", "company_name", "segment", "industry")
    plans = wh.clean("plans").select("plan_id", "plan_name")
    out = join_shuffled(scored(inputs), names, "customer_id", "left").join(plans, "plan_id", "left")
    return out.select(
        "customer_id",
        "company_name",
        "segment",
        "industry",
        "plan_name",
        "billing_interval",
        usd("mrr_cents").alias("mrr_usd"),
        "usage_score",
        "payment_score",
        "support_score",
        "tenure_score",
        "feature_score",
        "health_score",
        "tenure_months",
    )


def risk_tier(health: Column) -> Column:
    return (
        F.when(health < 30, "critical")
        .when(health < 50, "high")
        .when(health < 70, "medium")
        .when(health < 85, "low")
        .otherwise("champion")
    )


def tier_rank(tier: Column) -> Column:
    """1 for the most severe tier through 5 for champions."""
    out = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(TIER_ORDER, start=1))):
        out = F.when(tier == name, F.lit(i)).otherwise(out)
    return out


def recommended_action(tier: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in RECOMMENDED_ACTIONS.items() for x in kv])
    return mapping[tier]


def build_churn_risk_segments(wh: Warehouse) -> DataFrame:
    h = wh.model("customer_health_scores")
    flags = {
        "flag_usage_declining": F.col("usage_score") < 40,
        "flag_payment_issues": F.col("payment_score") < 60,
        "flag_support_overloaded": F.col("support_score") < 50,
        "flag_low_feature_adoption": F.col("feature_score") < 30,
        "flag_new_customer_risk": F.col("tenure_months") < 3,
    }
    flag_count = sum((F.coalesce(c, F.lit(False)).cast("int") for c in flags.values()), F.lit(0))
    tier = risk_tier(F.col("health_score"))
    return h.select(
        "customer_id",
        "company_name",
        "segment",
        "industry",
        "plan_name",
        "billing_interval",
        "mrr_usd",
        "health_score",
        tier.alias("risk_tier"),
        flag_count.cast("int").alias("risk_flag_count"),
        *[c.alias(n) for n, c in flags.items()],
        "usage_score",
        "payment_score",
        "support_score",
        "tenure_score",
        "feature_score",
        "tenure_months",
        F.when(F.col("health_score") < 50, F.col("mrr_usd")).otherwise(F.lit(0.0)).alias(
            "mrr_at_risk_usd"
        ),
        recommended_action(tier).alias("recommended_action"),
    )


