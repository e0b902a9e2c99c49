"""Monthly revenue overview: MRR, ARR, the MRR bridge, retention and churn rate.

One ``groupBy(month)`` over the stored ledger computes every component with
conditional sums in integer cents; the bridge, ratios and segment columns are
then column arithmetic on that one small row per month. Month cardinality is
bounded by the horizon, so the aggregation is partial on the map side and the
final stage handles a few dozen rows whatever the data size.

Net and gross revenue retention are one-month rates: beginning MRR is the
previous month's MRR of customers typed unchanged, expansion, contraction or
churned (reactivations are in neither).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import pct, round_ratio, sum_where, usd
from ledgerlens.warehouse import Warehouse

RETAINED_TYPES = ("unchanged", "expansion", "contraction", "churned")
SEGMENT_COLUMNS = (("smb", "smb_mrr_usd"), ("mid_market", "mid_market_mrr_usd"), ("enterprise", "enterprise_mrr_usd"))


def bridge_aggs() -> list[Column]:
    """Cent sums and customer counts of the MRR bridge over ledger rows."""
    t = F.col("movement_type")
    cur, prev, change = F.col("current_mrr_cents"), F.col("prev_mrr_cents"), F.col("mrr_change_cents")
    return [
        sum_where(cur > 0, cur).alias("total_c"),
        sum_where(t == "new", cur).alias("new_c"),
        sum_where(t == "expansion", change).alias("expansion_c"),
        sum_where(t == "contraction", F.abs(change)).alias("contraction_c"),
        sum_where(t == "churned", prev).alias("churned_c"),
        sum_where(t == "reactivation", cur).alias("reactivation_c"),
        sum_where(t.isin(*RETAINED_TYPES), prev).alias("begin_c"),
        F.count_if(cur > 0).alias("active_customers"),
        F.count_if(t == "new").alias("new_customers"),
        F.count_if(t == "expansion").alias("expansion_customers"),
        F.count_if(t == "contraction").alias("contraction_customers"),
        F.count_if(t == "churned").alias("churned_customers"),
        F.count_if(t == "reactivation").alias("reactivation_customers"),
        F.count_if(t.isin(*RETAINED_TYPES)).alias("beginning_customers"),
    ]


def nrr() -> Column:
    begin = F.col("begin_c")
    kept = begin + F.col("expansion_c") - F.col("contraction_c") - F.col("churned_c")
    return pct(kept, begin, 2)


def grr() -> Column:
    begin = F.col("begin_c")
    kept = F.least(begin, begin - F.col("contraction_c") - F.col("churned_c"))
    return pct(kept, begin, 2)


def churn_rate() -> Column:
    return pct(F.col("churned_customers"), F.col("beginning_customers"), 2)


def net_new_c() -> Column:
    return (
        F.col("new_c")
        + F.col("expansion_c")
        + F.col("reactivation_c")
        - F.col("contraction_c")
        - F.col("churned_c")
    )


def build_monthly_revenue_overview(wh: Warehouse) -> DataFrame:
    return overview_from_ledger(wh.model("mrr_movement_report"))


def overview_from_ledger(ledger: DataFrame) -> DataFrame:
    """The overview rows of the months present in ``ledger``."""
    seg = F.col("segment")
    cur = F.col("current_mrr_cents")
    extra = [sum_where((cur > 0) & (seg == s), cur).alias(f"{s}_c") for s, _ in SEGMENT_COLUMNS]
    sums = ledger.groupBy("month").agg(*bridge_aggs(), *extra)
    return sums.select(
        "month",
        usd("total_c").alias("total_mrr_usd"),
        usd(F.col("total_c") * 12).alias("arr_usd"),
        usd("new_c").alias("new_mrr_usd"),
        usd("expansion_c").alias("expansion_mrr_usd"),
        usd("contraction_c").alias("contraction_mrr_usd"),
        usd("churned_c").alias("churned_mrr_usd"),
        usd("reactivation_c").alias("reactivation_mrr_usd"),
        usd(net_new_c()).alias("net_new_mrr_usd"),
        nrr().alias("nrr_pct"),
        grr().alias("grr_pct"),
        churn_rate().alias("customer_churn_rate_pct"),
        "active_customers",
        "new_customers",
        "expansion_customers",
        "contraction_customers",
        "churned_customers",
        "reactivation_customers",
        *[usd(f"{s}_c").alias(name) for s, name in SEGMENT_COLUMNS],
        round_ratio(F.col("total_c"), F.col("active_customers") * 100, 2).alias("arpa_usd"),
    )
