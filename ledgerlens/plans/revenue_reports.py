"""Reports over the monthly overview and the revenue ledger.

The overview holds one row per month, so its reports are small: windows over
the whole month series (``lag``, a latest-month pick, means) run on a few
dozen rows. Reports over the ledger aggregate first (by month, segment or
industry) and only then rank or share, so the whole-table windows never see
ledger rows, only aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import pct, usd
from ledgerlens.plans.overview import RETAINED_TYPES, SEGMENT_COLUMNS, bridge_aggs, churn_rate, grr, nrr
from ledgerlens.warehouse import Warehouse
from ledgerlens.operators.scalars import beside

def _whole() -> Window:
    """The whole (already aggregated) result as one window frame."""
    return Window.partitionBy()


def _overview(wh: Warehouse) -> DataFrame:
    return wh.model("monthly_revenue_overview")


def _ledger(wh: Warehouse) -> DataFrame:
    return wh.model("mrr_movement_report")


def _latest_first(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(F.col("month").desc()).limit(n)


# ------------------------------------------------------------ revenue page


def kpi_latest(wh: Warehouse) -> DataFrame:
    """Latest month's KPIs with changes against the month before it."""
    w = Window.orderBy("month")
    o = _overview(wh)
    cols = ["total_mrr_usd", "active_customers", "nrr_pct", "grr_pct", "customer_churn_rate_pct"]
    lagged = o.select(
        "month",
        "arr_usd",
        *cols,
        F.lag("month").over(w).alias("prev_month"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
    )
    latest = _latest_first(lagged, 1)

    def delta(c: str) -> Column:
        return F.col(c) - F.col(f"prev_{c}")

    return latest.select(
        "month",
        "prev_month",
        "total_mrr_usd",
        delta("total_mrr_usd").alias("mrr_delta_usd"),
        "arr_usd",
        "active_customers",
        delta("active_customers").alias("active_customers_delta"),
        "nrr_pct",
        delta("nrr_pct").alias("nrr_delta_pp"),
        "grr_pct",
        delta("grr_pct").alias("grr_delta_pp"),
        "customer_churn_rate_pct",
        delta("customer_churn_rate_pct").alias("churn_delta_pp"),
    )


def revenue_trend(wh: Warehouse) -> DataFrame:
    return _overview(wh).select(
        "month",
        "total_mrr_usd",
        "arr_usd",
        "active_customers",
        "arpa_usd",
        "nrr_pct",
        "grr_pct",
        "customer_churn_rate_pct",
        "smb_mrr_usd",
        "mid_market_mrr_usd",
        "enterprise_mrr_usd",
    )


def mrr_yoy_growth(wh: Warehouse) -> DataFrame:
    o = _overview(wh)
    latest = _latest_first(o.select("month", "total_mrr_usd"), 1).withColumn(
        "year_ago_month", F.add_months("month", -12)
    )
    ago = o.select(
        F.col("month").alias("year_ago_month"), F.col("total_mrr_usd").alias("year_ago_mrr_usd")
    )
    growth = F.when(
        F.col("year_ago_mrr_usd") != 0,
        (F.col("total_mrr_usd") / F.col("year_ago_mrr_usd") - 1) * 100,
    )
    return latest.join(ago, "year_ago_month", "left").select(
        "month", "year_ago_month", "total_mrr_usd", "year_ago_mrr_usd", growth.alias("growth_pct")
    )


def retention_compounded(wh: Warehouse) -> DataFrame:
    o = _overview(wh)
    last12 = _latest_first(o.select("month", "nrr_pct", "grr_pct"), 12)
    compounded = last12.agg(
        (F.product(F.col("nrr_pct") / 100) * 100).alias("nrr_12m_pct"),
        (F.product(F.col("grr_pct") / 100) * 100).alias("grr_12m_pct"),
        F.count_if(F.col("nrr_pct").isNotNull()).alias("_nrr_n"),
        F.count_if(F.col("grr_pct").isNotNull()).alias("_grr_n"),
        F.count(F.lit(1)).alias("months_used"),
    )
    means = o.agg(F.avg("nrr_pct").alias("avg_nrr_pct"), F.avg("grr_pct").alias("avg_grr_pct"))
    return beside(means, compounded).select(
        "avg_nrr_pct",
        "avg_grr_pct",
        F.when(F.col("_nrr_n") > 0, F.col("nrr_12m_pct")).alias("nrr_12m_pct"),
        F.when(F.col("_grr_n") > 0, F.col("grr_12m_pct")).alias("grr_12m_pct"),
        "months_used",
    )


def avg_churn_rate(wh: Warehouse) -> DataFrame:
    return _overview(wh).agg(
        F.avg("customer_churn_rate_pct").alias("avg_churn_rate_pct"),
        F.count("customer_churn_rate_pct").alias("months"),
    )


def mrr_by_segment(wh: Warehouse) -> DataFrame:
    o = _overview(wh)
    pairs = [F.struct(F.lit(s).alias("segment"), F.col(c).alias("mrr_usd")) for s, c in SEGMENT_COLUMNS]
    return o.select("month", F.inline(F.array(*pairs)))


def latest_months(wh: Warehouse, n: int = 3) -> DataFrame:
    return _latest_first(
        _overview(wh).select(
            "month",
            "total_mrr_usd",
            "arr_usd",
            "active_customers",
            "new_customers",
            "churned_customers",
            "nrr_pct",
            "grr_pct",
            "customer_churn_rate_pct",
        ),
        n,
    )


# ---------------------------------------------------------- waterfall page


def waterfall_totals(wh: Warehouse, start_month=None, end_month=None) -> DataFrame:
    """Bridge totals over [start_month, end_month] (default: all months present).

    The net leaves reactivation out, as the waterfall shows it apart.
    """
    o = _overview(wh)
    bounds = o.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    lo = F.lit(start_month).cast("date") if start_month is not None else F.col("lo")
    hi = F.lit(end_month).cast("date") if end_month is not None else F.col("hi")
    ranged = beside(o, bounds).where(F.col("month").between(lo, hi))
    totals = ranged.agg(
        F.first(lo).alias("start_month"),
        F.first(hi).alias("end_month"),
        F.sum("new_mrr_usd").alias("total_new_usd"),
        F.sum("expansion_mrr_usd").alias("total_expansion_usd"),
        F.sum("contraction_mrr_usd").alias("total_contraction_usd"),
        F.sum("churned_mrr_usd").alias("total_churned_usd"),
        F.sum("reactivation_mrr_usd").alias("total_reactivation_usd"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("net_new_mrr_usd") > 0).alias("positive_net_months"),
    )
    net = (
        F.col("total_new_usd")
        + F.col("total_expansion_usd")
        - F.col("total_contraction_usd")
        - F.col("total_churned_usd")
    )
    return totals.select(
        "start_month",
        "end_month",
        "total_new_usd",
        "total_expansion_usd",
        "total_contraction_usd",
        "total_churned_usd",
        "total_reactivation_usd",
        net.alias("net_usd"),
        "months",
        "positive_net_months",
    )


def waterfall_series(wh: Warehouse) -> DataFrame:
    o = _overview(wh)
    parts = [
        ("new", F.col("new_mrr_usd")),
        ("expansion", F.col("expansion_mrr_usd")),
        ("reactivation", F.col("reactivation_mrr_usd")),
        ("contraction", -F.col("contraction_mrr_usd")),
        ("churned", -F.col("churned_mrr_usd")),
        ("net_new", F.col("net_new_mrr_usd")),
    ]
    pairs = [F.struct(F.lit(n).alias("component"), v.alias("signed_mrr_usd")) for n, v in parts]
    return o.select("month", F.inline(F.array(*pairs)))


def customer_movement(wh: Warehouse) -> DataFrame:
    o = _overview(wh)
    return o.select(
        "month",
        "new_customers",
        (-F.col("churned_customers")).alias("churned_customers_signed"),
        "reactivation_customers",
        (F.col("new_customers") + F.col("reactivation_customers") - F.col("churned_customers")).alias(
            "net_customer_change"
        ),
    )


def waterfall_detail(wh: Warehouse) -> DataFrame:
    return (
        _overview(wh)
        .select(
            "month",
            "total_mrr_usd",
            "new_mrr_usd",
            "expansion_mrr_usd",
            "contraction_mrr_usd",
            "churned_mrr_usd",
            "net_new_mrr_usd",
        )
        .orderBy(F.col("month").desc())
    )


# -------------------------------------------------------------- churn page


def _churned(wh: Warehouse) -> DataFrame:
    return _ledger(wh).where(F.col("movement_type") == "churned")


def churn_by_segment(wh: Warehouse) -> DataFrame:
    """Per (month, segment): churned customers, MRR lost, active customers.

    The ledger has one row per customer-month, so counts of rows are counts of
    distinct customers.
    """
    t = F.col("movement_type")
    return _ledger(wh).groupBy("month", "segment").agg(
        F.count_if(t == "churned").alias("churned_customers"),
        usd(F.coalesce(F.sum(F.when(t == "churned", F.col("prev_mrr_cents"))), F.lit(0))).alias(
            "churned_mrr_usd"
        ),
        F.count_if(F.col("current_mrr_cents") > 0).alias("active_customers"),
    )


def churn_trend(wh: Warehouse) -> DataFrame:
    return _overview(wh).select(
        "month",
        "customer_churn_rate_pct",
        "nrr_pct",
        "churned_mrr_usd",
        "churned_customers",
        "active_customers",
    )


def churned_accounts_top(wh: Warehouse, n: int = 20) -> DataFrame:
    """The ``n`` largest churn events by MRR lost."""
    order = [F.col("prev_mrr_cents").desc(), F.col("month").asc(), F.col("customer_id").asc()]
    top = _churned(wh).orderBy(*order).limit(n)
    return top.select(
        "customer_id",
        "company_name",
        "segment",
        "industry",
        F.col("month").alias("churn_month"),
        "plan_name",
        F.col("prev_mrr_usd").alias("lost_mrr_usd"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def churn_kpis(wh: Warehouse) -> DataFrame:
    o = _overview(wh)
    rate = o.agg(F.avg("customer_churn_rate_pct").alias("avg_churn_rate_pct"))
    latest = _latest_first(o.select("month", "nrr_pct"), 1).select(
        F.col("nrr_pct").alias("latest_nrr_pct")
    )
    lost = _churned(wh).agg(
        usd(F.coalesce(F.sum("prev_mrr_cents"), F.lit(0))).alias("total_lost_mrr_usd"),
        F.count(F.lit(1)).alias("churn_events"),
    )
    per_event = F.when(
        F.col("churn_events") > 0, F.col("total_lost_mrr_usd") / F.col("churn_events")
    ).otherwise(F.lit(0.0))
    return (
        beside(rate, lost)
        .join(latest, how="left")
        .select(
            "avg_churn_rate_pct",
            "total_lost_mrr_usd",
            "churn_events",
            "latest_nrr_pct",
            per_event.alias("avg_lost_per_event_usd"),
        )
    )


def churn_segment_pivot(wh: Warehouse) -> DataFrame:
    segments = [s for s, _ in SEGMENT_COLUMNS]
    wide = (
        churn_by_segment(wh)
        .groupBy("month")
        .pivot("segment", segments)
        .agg(F.first("churned_mrr_usd"))
    )
    return wide.select("month", *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in segments])


def churn_by_industry(wh: Warehouse, n: int = 10) -> DataFrame:
    per = (
        _churned(wh)
        .where(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(F.sum("prev_mrr_cents").alias("lost_c"))
    )
    order = [F.col("lost_c").desc(), F.col("industry").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        "industry",
        usd("lost_c").alias("lost_mrr_usd"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def churn_segment_stats(wh: Warehouse) -> DataFrame:
    per = (
        _churned(wh)
        .where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("prev_mrr_cents").alias("lost_c"))
    )
    total_events = F.sum("events").over(_whole())
    total_lost = F.sum("lost_c").over(_whole())
    loss_per_event = usd("lost_c") / F.col("events")
    ranked = per.select(
        "segment",
        "events",
        "lost_c",
        (F.col("events") * 100.0 / total_events).alias("events_share_pct"),
        F.when(total_lost != 0, F.col("lost_c") * 100.0 / total_lost).alias("lost_share_pct"),
        loss_per_event.alias("loss_per_event_usd"),
    )
    by_events = Window.orderBy(F.col("events").desc(), F.col("segment").asc())
    by_loss = Window.orderBy(F.col("loss_per_event_usd").desc(), F.col("segment").asc())
    return ranked.select(
        "segment",
        "events",
        usd("lost_c").alias("lost_mrr_usd"),
        "events_share_pct",
        "lost_share_pct",
        "loss_per_event_usd",
        (F.row_number().over(by_events) == 1).alias("most_events"),
        (F.row_number().over(by_loss) == 1).alias("highest_loss_per_event"),
    )


def movement_distribution(wh: Warehouse) -> DataFrame:
    per = _ledger(wh).groupBy("movement_type").agg(F.count(F.lit(1)).alias("row_count"))
    return per.select("movement_type", "row_count", pct(F.col("row_count"), F.sum("row_count").over(_whole()), 1).alias("pct"))


def revenue_churn_rate(wh: Warehouse) -> DataFrame:
    t = F.col("movement_type")
    per = _ledger(wh).groupBy("month").agg(
        F.coalesce(F.sum(F.when(t.isin(*RETAINED_TYPES), F.col("prev_mrr_cents"))), F.lit(0)).alias("begin_c"),
        F.coalesce(F.sum(F.when(t == "churned", F.col("prev_mrr_cents"))), F.lit(0)).alias("churned_c"),
    )
    return per.select(
        "month",
        usd("begin_c").alias("beginning_mrr_usd"),
        usd("churned_c").alias("churned_mrr_usd"),
        pct(F.col("churned_c"), F.col("begin_c"), 2).alias("revenue_churn_rate_pct"),
    )


# ----------------------------------------------------------- segment views


def nrr_by_segment(wh: Warehouse) -> DataFrame:
    sums = _ledger(wh).groupBy("month", "segment").agg(*bridge_aggs())
    return sums.select(
        "month",
        "segment",
        usd("begin_c").alias("beginning_mrr_usd"),
        usd("total_c").alias("total_mrr_usd"),
        nrr().alias("nrr_pct"),
        grr().alias("grr_pct"),
        churn_rate().alias("customer_churn_rate_pct"),
    )


def ltv_by_segment(wh: Warehouse) -> DataFrame:
    """ARPA over monthly customer churn rate, per segment and overall."""
    ledger = _ledger(wh)
    t = F.col("movement_type")
    cur = F.col("current_mrr_cents")
    aggs = [
        F.coalesce(F.sum(F.when(cur > 0, cur)), F.lit(0)).alias("total_c"),
        F.count_if(cur > 0).alias("active_n"),
        F.count_if(t == "churned").alias("churned_n"),
        F.count_if(t.isin(*RETAINED_TYPES)).alias("base_n"),
    ]
    segments = [s for s, _ in SEGMENT_COLUMNS]
    per = ledger.where(F.col("segment").isin(*segments)).groupBy("segment").agg(*aggs)
    overall = ledger.agg(*aggs).select(F.lit("all").alias("segment"), "*")
    both = per.unionByName(overall)
    arpa = F.when(F.col("active_n") > 0, F.col("total_c") / F.col("active_n") / 100.0)
    rate = F.when(F.col("base_n") > 0, F.col("churned_n") / F.col("base_n"))
    return both.select(
        "segment",
        arpa.alias("arpa_usd"),
        rate.cast("double").alias("churn_rate"),
        F.when(rate > 0, arpa / rate).alias("ltv_usd"),
    )


