-- Reports over the models and the clean tables, in DuckDB SQL.

-- block: kpi_latest
-- needs: monthly_revenue_overview
SELECT l.month, p.month AS prev_month, l.total_mrr_usd, l.total_mrr_usd - p.total_mrr_usd AS mrr_delta_usd,
  l.arr_usd, l.active_customers, l.active_customers - p.active_customers AS active_customers_delta,
  l.nrr_pct, l.nrr_pct - p.nrr_pct AS nrr_delta_pp, l.grr_pct, l.grr_pct - p.grr_pct AS grr_delta_pp,
  l.customer_churn_rate_pct, l.customer_churn_rate_pct - p.customer_churn_rate_pct AS churn_delta_pp
FROM (SELECT * FROM monthly_revenue_overview ORDER BY month DESC LIMIT 1) l
LEFT JOIN monthly_revenue_overview p ON p.month = (SELECT max(month) FROM monthly_revenue_overview WHERE month < l.month)

-- block: revenue_trend
-- needs: monthly_revenue_overview
SELECT month, total_mrr_usd, arr_usd, active_customers, arpa_usd, nrr_pct, grr_pct, customer_churn_rate_pct,
  smb_mrr_usd, mid_market_mrr_usd, enterprise_mrr_usd FROM monthly_revenue_overview

-- block: mrr_yoy_growth
-- needs: monthly_revenue_overview
SELECT l.month, (l.month - INTERVAL 12 MONTH)::DATE AS year_ago_month, l.total_mrr_usd, a.total_mrr_usd AS year_ago_mrr_usd,
  CASE WHEN a.total_mrr_usd <> 0 THEN 100 * (l.total_mrr_usd / a.total_mrr_usd - 1) END AS growth_pct
FROM (SELECT * FROM monthly_revenue_overview ORDER BY month DESC LIMIT 1) l
LEFT JOIN monthly_revenue_overview a ON a.month = (l.month - INTERVAL 12 MONTH)::DATE

-- block: retention_compounded
-- needs: monthly_revenue_overview
SELECT (SELECT avg(nrr_pct) FROM monthly_revenue_overview) AS avg_nrr_pct,
  (SELECT avg(grr_pct) FROM monthly_revenue_overview) AS avg_grr_pct,
  100 * product(nrr_pct / 100) AS nrr_12m_pct, 100 * product(grr_pct / 100) AS grr_12m_pct, count(*) AS months_used
FROM (SELECT * FROM monthly_revenue_overview ORDER BY month DESC LIMIT 12)

-- block: avg_churn_rate
-- needs: monthly_revenue_overview
SELECT avg(customer_churn_rate_pct) AS avg_churn_rate_pct, count(customer_churn_rate_pct) AS months FROM monthly_revenue_overview

-- block: mrr_by_segment
-- needs: monthly_revenue_overview
SELECT month, 'smb' AS segment, smb_mrr_usd AS mrr_usd FROM monthly_revenue_overview
UNION ALL SELECT month, 'mid_market', mid_market_mrr_usd FROM monthly_revenue_overview
UNION ALL SELECT month, 'enterprise', enterprise_mrr_usd FROM monthly_revenue_overview

-- block: latest_months
-- needs: monthly_revenue_overview
SELECT month, total_mrr_usd, arr_usd, active_customers, new_customers, churned_customers, nrr_pct, grr_pct, customer_churn_rate_pct
FROM monthly_revenue_overview ORDER BY month DESC LIMIT 3

-- block: waterfall_totals
-- needs: monthly_revenue_overview
SELECT min(month) AS start_month, max(month) AS end_month, sum(new_mrr_usd) AS total_new_usd,
  sum(expansion_mrr_usd) AS total_expansion_usd, sum(contraction_mrr_usd) AS total_contraction_usd,
  sum(churned_mrr_usd) AS total_churned_usd, sum(reactivation_mrr_usd) AS total_reactivation_usd,
  sum(new_mrr_usd) + sum(expansion_mrr_usd) - sum(contraction_mrr_usd) - sum(churned_mrr_usd) AS net_usd,
  count(*) AS months, count(*) FILTER (WHERE net_new_mrr_usd > 0) AS positive_net_months
FROM monthly_revenue_overview

-- block: waterfall_series
-- needs: monthly_revenue_overview
SELECT month, 'new' AS component, new_mrr_usd AS signed_mrr_usd FROM monthly_revenue_overview
UNION ALL SELECT month, 'expansion', expansion_mrr_usd FROM monthly_revenue_overview
UNION ALL SELECT month, 'reactivation', reactivation_mrr_usd FROM monthly_revenue_overview
UNION ALL SELECT month, 'contraction', -contraction_mrr_usd FROM monthly_revenue_overview
UNION ALL SELECT month, 'churned', -churned_mrr_usd FROM monthly_revenue_overview
UNION ALL SELECT month, 'net_new', net_new_mrr_usd FROM monthly_revenue_overview

-- block: customer_movement
-- needs: monthly_revenue_overview
SELECT month, new_customers, -churned_customers AS churned_customers_signed, reactivation_customers,
  new_customers + reactivation_customers - churned_customers AS net_customer_change FROM monthly_revenue_overview

-- block: waterfall_detail
-- needs: monthly_revenue_overview
SELECT month, total_mrr_usd, new_mrr_usd, expansion_mrr_usd, contraction_mrr_usd, churned_mrr_usd, net_new_mrr_usd
FROM monthly_revenue_overview

-- block: churn_by_segment
-- needs: mrr_movement_report
SELECT month, segment, count(DISTINCT customer_id) FILTER (WHERE movement_type = 'churned') AS churned_customers,
  COALESCE(sum(prev_mrr_cents) FILTER (WHERE movement_type = 'churned'), 0)::DOUBLE / 100 AS churned_mrr_usd,
  count(DISTINCT customer_id) FILTER (WHERE current_mrr_cents > 0) AS active_customers
FROM mrr_movement_report GROUP BY month, segment

-- block: churn_trend
-- needs: monthly_revenue_overview
SELECT month, customer_churn_rate_pct, nrr_pct, churned_mrr_usd, churned_customers, active_customers FROM monthly_revenue_overview

-- block: churned_accounts_top
-- needs: mrr_movement_report
SELECT customer_id, company_name, segment, industry, month AS churn_month, plan_name, prev_mrr_usd AS lost_mrr_usd,
  row_number() OVER (ORDER BY prev_mrr_cents DESC, month, customer_id)::INTEGER AS rank
FROM mrr_movement_report WHERE movement_type = 'churned'
ORDER BY prev_mrr_cents DESC, month, customer_id LIMIT 20

-- block: churn_kpis
-- needs: monthly_revenue_overview, mrr_movement_report
SELECT (SELECT avg(customer_churn_rate_pct) FROM monthly_revenue_overview) AS avg_churn_rate_pct,
  COALESCE(sum(prev_mrr_usd), 0) AS total_lost_mrr_usd, count(*) AS churn_events,
  (SELECT nrr_pct FROM monthly_revenue_overview ORDER BY month DESC LIMIT 1) AS latest_nrr_pct,
  CASE WHEN count(*) > 0 THEN COALESCE(sum(prev_mrr_usd), 0) / count(*) ELSE 0 END AS avg_lost_per_event_usd
FROM mrr_movement_report WHERE movement_type = 'churned'

-- block: churn_segment_pivot
-- needs: churn_by_segment
SELECT month,
  COALESCE(max(churned_mrr_usd) FILTER (WHERE segment = 'smb'), 0) AS smb,
  COALESCE(max(churned_mrr_usd) FILTER (WHERE segment = 'mid_market'), 0) AS mid_market,
  COALESCE(max(churned_mrr_usd) FILTER (WHERE segment = 'enterprise'), 0) AS enterprise
FROM churn_by_segment GROUP BY month

-- block: churn_by_industry
-- needs: mrr_movement_report
SELECT industry, lost::DOUBLE / 100 AS lost_mrr_usd, row_number() OVER (ORDER BY lost DESC, industry)::INTEGER AS rank
FROM (SELECT industry, sum(prev_mrr_cents) AS lost FROM mrr_movement_report
      WHERE movement_type = 'churned' AND industry IS NOT NULL GROUP BY industry)
ORDER BY lost DESC, industry LIMIT 10

-- block: churn_segment_stats
-- needs: mrr_movement_report
SELECT segment, events, lost::DOUBLE / 100 AS lost_mrr_usd,
  100.0 * events / sum(events) OVER () AS events_share_pct,
  CASE WHEN sum(lost) OVER () <> 0 THEN 100.0 * lost / sum(lost) OVER () END AS lost_share_pct,
  lost::DOUBLE / 100 / events AS loss_per_event_usd,
  row_number() OVER (ORDER BY events DESC, segment) = 1 AS most_events,
  row_number() OVER (ORDER BY lost::DOUBLE / 100 / events DESC, segment) = 1 AS highest_loss_per_event
FROM (SELECT segment, count(*) AS events, sum(prev_mrr_cents) AS lost FROM mrr_movement_report
      WHERE movement_type = 'churned' AND segment IS NOT NULL GROUP BY segment)

-- block: movement_distribution
-- needs: mrr_movement_report
SELECT movement_type, n AS row_count, ((2 * n::HUGEINT * 1000 + t) // (2 * t))::DOUBLE / 10 AS pct
FROM (SELECT movement_type, count(*) AS n, sum(count(*)) OVER () AS t FROM mrr_movement_report GROUP BY 1)

-- block: revenue_churn_rate
-- needs: mrr_movement_report
SELECT month, b::DOUBLE / 100 AS beginning_mrr_usd, c::DOUBLE / 100 AS churned_mrr_usd,
  CASE WHEN b > 0 THEN ((2 * c::HUGEINT * 10000 + b) // (2 * b))::DOUBLE / 100 END AS revenue_churn_rate_pct
FROM (SELECT month,
  COALESCE(sum(prev_mrr_cents) FILTER (WHERE movement_type IN ('unchanged', 'expansion', 'contraction', 'churned')), 0) AS b,
  COALESCE(sum(prev_mrr_cents) FILTER (WHERE movement_type = 'churned'), 0) AS c
  FROM mrr_movement_report GROUP BY month)

-- block: nrr_by_segment
-- needs: mrr_movement_report
SELECT month, segment, b::DOUBLE / 100 AS beginning_mrr_usd, t::DOUBLE / 100 AS total_mrr_usd,
  CASE WHEN b > 0 THEN ((2 * (b + e - k - c)::HUGEINT * 10000 + b) // (2 * b))::DOUBLE / 100 END AS nrr_pct,
  CASE WHEN b > 0 THEN ((2 * least(b, b - k - c)::HUGEINT * 10000 + b) // (2 * b))::DOUBLE / 100 END AS grr_pct,
  CASE WHEN bn > 0 THEN ((2 * cn::HUGEINT * 10000 + bn) // (2 * bn))::DOUBLE / 100 END AS customer_churn_rate_pct
FROM (SELECT month, segment,
  COALESCE(sum(prev_mrr_cents) FILTER (WHERE movement_type IN ('unchanged', 'expansion', 'contraction', 'churned')), 0) AS b,
  COALESCE(sum(mrr_change_cents) FILTER (WHERE movement_type = 'expansion'), 0) AS e,
  COALESCE(sum(-mrr_change_cents) FILTER (WHERE movement_type = 'contraction'), 0) AS k,
  COALESCE(sum(prev_mrr_cents) FILTER (WHERE movement_type = 'churned'), 0) AS c,
  COALESCE(sum(current_mrr_cents) FILTER (WHERE current_mrr_cents > 0), 0) AS t,
  count(*) FILTER (WHERE movement_type = 'churned') AS cn,
  count(*) FILTER (WHERE movement_type IN ('unchanged', 'expansion', 'contraction', 'churned')) AS bn
  FROM mrr_movement_report GROUP BY month, segment)

-- block: ltv_by_segment
-- needs: mrr_movement_report
SELECT segment,
  CASE WHEN a > 0 THEN t::DOUBLE / a / 100 END AS arpa_usd,
  CASE WHEN b > 0 THEN c::DOUBLE / b END AS churn_rate,
  CASE WHEN b > 0 AND c > 0 AND a > 0 THEN (t::DOUBLE / a / 100) / (c::DOUBLE / b) END AS ltv_usd
FROM (
  SELECT COALESCE(segment, 'all') AS segment,
    COALESCE(sum(current_mrr_cents) FILTER (WHERE current_mrr_cents > 0), 0) AS t,
    count(*) FILTER (WHERE current_mrr_cents > 0) AS a,
    count(*) FILTER (WHERE movement_type = 'churned') AS c,
    count(*) FILTER (WHERE movement_type IN ('unchanged', 'expansion', 'contraction', 'churned')) AS b
  FROM (SELECT * FROM mrr_movement_report WHERE segment IN ('smb', 'mid_market', 'enterprise'))
  GROUP BY segment
  UNION ALL
  SELECT 'all',
    COALESCE(sum(current_mrr_cents) FILTER (WHERE current_mrr_cents > 0), 0),
    count(*) FILTER (WHERE current_mrr_cents > 0),
    count(*) FILTER (WHERE movement_type = 'churned'),
    count(*) FILTER (WHERE movement_type IN ('unchanged', 'expansion', 'contraction', 'churned'))
  FROM mrr_movement_report
)

-- block: cohort_triangle
-- needs: cohort_retention
SELECT cohort_month, max(cohort_size) AS cohort_size,
  max(retention_pct) FILTER (WHERE period_number = 0) AS p0, max(retention_pct) FILTER (WHERE period_number = 1) AS p1,
  max(retention_pct) FILTER (WHERE period_number = 2) AS p2, max(retention_pct) FILTER (WHERE period_number = 3) AS p3,
  max(retention_pct) FILTER (WHERE period_number = 4) AS p4, max(retention_pct) FILTER (WHERE period_number = 5) AS p5,
  max(retention_pct) FILTER (WHERE period_number = 6) AS p6, max(retention_pct) FILTER (WHERE period_number = 7) AS p7,
  max(retention_pct) FILTER (WHERE period_number = 8) AS p8, max(retention_pct) FILTER (WHERE period_number = 9) AS p9,
  max(retention_pct) FILTER (WHERE period_number = 10) AS p10, max(retention_pct) FILTER (WHERE period_number = 11) AS p11,
  max(retention_pct) FILTER (WHERE period_number = 12) AS p12
FROM cohort_retention GROUP BY cohort_month

-- block: cohort_kpis
-- needs: cohort_retention
SELECT count(*) FILTER (WHERE period_number = 0) AS total_cohorts,
  avg(cohort_size) FILTER (WHERE period_number = 0) AS avg_cohort_size,
  avg(retention_pct) FILTER (WHERE period_number = 3) AS avg_m3_pct,
  avg(retention_pct) FILTER (WHERE period_number = 6) AS avg_m6_pct,
  avg(retention_pct) FILTER (WHERE period_number = 12) AS avg_m12_pct
FROM cohort_retention

-- block: cohort_curve
-- needs: cohort_retention
SELECT period_number, avg(retention_pct) AS avg_retention_pct, count(*) AS cohorts
FROM cohort_retention WHERE period_number <= 12 GROUP BY period_number

-- block: cohort_sizes
-- needs: cohort_retention
SELECT cohort_month, cohort_size, avg(cohort_size) OVER () AS avg_cohort_size FROM cohort_retention WHERE period_number = 0

-- block: cohort_snapshot
-- needs: cohort_retention
SELECT cohort_month, retention_pct,
  CASE WHEN retention_pct >= 80 THEN 'strong' WHEN retention_pct >= 60 THEN 'moderate' ELSE 'weak' END AS band,
  avg(retention_pct) OVER () AS period_mean_pct
FROM cohort_retention WHERE period_number = 6

-- block: cohort_sample
-- needs: cohort_triangle
SELECT cohort_month, cohort_size, p0 AS m0, p3 AS m3, p6 AS m6, p12 AS m12 FROM cohort_triangle ORDER BY cohort_month LIMIT 6

-- block: cohort_by_segment
-- needs: cohorts, customers_clean, mrr_monthly_snapshot
SELECT x.segment, x.cohort_month,
  ((year(a.month) - year(x.cohort_month)) * 12 + month(a.month) - month(x.cohort_month))::INTEGER AS period_number,
  z.cohort_size, count(DISTINCT a.customer_id) AS retained_customers,
  ((2 * count(DISTINCT a.customer_id)::HUGEINT * 10000 + z.cohort_size) // (2 * z.cohort_size))::DOUBLE / 100 AS retention_pct
FROM mrr_monthly_snapshot a
JOIN (SELECT k.customer_id, k.cohort_month, c.segment FROM cohorts k JOIN customers_clean c USING (customer_id)) x USING (customer_id)
JOIN (SELECT c.segment, k.cohort_month, count(*) AS cohort_size FROM cohorts k JOIN customers_clean c USING (customer_id) GROUP BY 1, 2) z
  ON z.segment = x.segment AND z.cohort_month = x.cohort_month
GROUP BY x.segment, x.cohort_month, z.cohort_size, a.month

-- block: risk_tier_counts
-- needs: churn_risk_segments
SELECT risk_tier, count(*) AS customers,
  (SELECT count(*) FROM churn_risk_segments WHERE risk_tier IN ('high', 'critical')) AS high_or_critical
FROM churn_risk_segments GROUP BY risk_tier

-- block: risk_mrr_alert
-- needs: churn_risk_segments
SELECT count(*) AS high_risk_customers,
  ((2 * sum(round(mrr_usd * 100))::HUGEINT + 100) // 200)::DOUBLE AS at_risk_mrr_usd
FROM churn_risk_segments WHERE risk_tier IN ('high', 'critical')

-- block: risk_distribution
-- needs: churn_risk_segments
SELECT risk_tier,
  CASE risk_tier WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 WHEN 'low' THEN 4 WHEN 'champion' THEN 5 END AS tier_order,
  count(*) AS customers, sum(round(mrr_usd * 100))::DOUBLE / 100 AS mrr_usd,
  sum(round(mrr_at_risk_usd * 100))::DOUBLE / 100 AS mrr_at_risk_usd
FROM churn_risk_segments GROUP BY risk_tier

-- block: health_kpis
-- needs: churn_risk_segments
SELECT avg(health_score) AS avg_health_score, median(health_score) AS median_health_score, count(*) AS active_accounts,
  count(*) FILTER (WHERE risk_tier = 'champion') AS champion_customers,
  COALESCE(sum(mrr_usd) FILTER (WHERE risk_tier = 'champion'), 0) AS champion_mrr_usd,
  count(*) FILTER (WHERE risk_tier IN ('high', 'critical')) AS at_risk_customers,
  COALESCE(sum(mrr_usd) FILTER (WHERE risk_tier IN ('high', 'critical')), 0) AS at_risk_mrr_usd
FROM churn_risk_segments

-- block: health_histogram
-- needs: customer_health_scores
SELECT b.bin_start::INTEGER AS bin_start, count(h.customer_id) AS customers
FROM range(0, 100, 5) b(bin_start)
LEFT JOIN customer_health_scores h
  ON h.health_score >= b.bin_start AND (h.health_score < b.bin_start + 5 OR (b.bin_start = 95 AND h.health_score = 100))
GROUP BY b.bin_start

-- block: health_vs_mrr
-- needs: churn_risk_segments
SELECT customer_id, health_score, mrr_usd, risk_tier, company_name, plan_name, tenure_months,
  least(mrr_usd, 2000) / 80 + 4 AS marker_size FROM churn_risk_segments

-- block: account_drilldown
-- needs: churn_risk_segments
SELECT customer_id, company_name, segment, mrr_usd, health_score, risk_tier, recommended_action,
  row_number() OVER (ORDER BY health_score, customer_id)::INTEGER AS position
FROM churn_risk_segments WHERE segment = 'enterprise'

-- block: account_vs_average
-- needs: customer_health_scores
SELECT customer_id, usage_score, payment_score, support_score, tenure_score, feature_score,
  avg(usage_score) OVER () AS avg_usage_score, avg(payment_score) OVER () AS avg_payment_score,
  avg(support_score) OVER () AS avg_support_score, avg(tenure_score) OVER () AS avg_tenure_score,
  avg(feature_score) OVER () AS avg_feature_score
FROM customer_health_scores

-- block: at_risk_accounts
-- needs: churn_risk_segments
SELECT customer_id, company_name, segment, plan_name, mrr_usd, health_score, risk_tier,
  COALESCE(NULLIF(concat_ws(', ',
    CASE WHEN flag_usage_declining THEN 'Usage ↓' END,
    CASE WHEN flag_payment_issues THEN 'Payment' END,
    CASE WHEN flag_support_overloaded THEN 'Support' END,
    CASE WHEN flag_low_feature_adoption THEN 'Low adopt' END,
    CASE WHEN flag_new_customer_risk THEN 'New acct' END), ''), '—') AS risk_flags,
  recommended_action
FROM churn_risk_segments WHERE risk_tier IN ('critical', 'high')

-- block: subscription_status_counts
-- needs: subscriptions_clean
SELECT status, count(*) AS subscriptions FROM subscriptions_clean GROUP BY status

-- block: active_mrr_by_segment
-- needs: subscriptions_clean, customers_clean
SELECT c.segment, count(DISTINCT s.customer_id) AS active_customers, count(*) AS active_subs,
  (sum(s.mrr_cents) // 100)::BIGINT AS total_mrr_usd, avg(s.mrr_cents) / 100 AS avg_mrr_usd
FROM subscriptions_clean s JOIN customers_clean c USING (customer_id) WHERE s.status = 'active' GROUP BY c.segment

-- block: active_mrr_total
-- needs: subscriptions_clean
SELECT (sum(mrr_cents) // 100)::BIGINT AS total_mrr_usd, (12 * (sum(mrr_cents) // 100))::BIGINT AS total_arr_usd,
  count(DISTINCT customer_id) AS active_customers
FROM subscriptions_clean WHERE status = 'active'

-- block: invoice_status_share
-- needs: invoices_clean
SELECT status, n AS invoices, ((2 * n::HUGEINT * 1000 + t) // (2 * t))::DOUBLE / 10 AS pct
FROM (SELECT status, count(*) AS n, sum(count(*)) OVER () AS t FROM invoices_clean GROUP BY status)

-- block: customer_segment_counts
-- needs: customers_clean
SELECT segment, count(*) AS customers FROM customers_clean GROUP BY segment

-- block: date_ranges
-- needs: customers_clean, invoices_clean
SELECT (SELECT min(signup_date) FROM customers_clean) AS first_signup, (SELECT max(signup_date) FROM customers_clean) AS last_signup,
  (SELECT min(billing_period_start) FROM invoices_clean) AS first_invoice_month,
  (SELECT max(billing_period_start) FROM invoices_clean) AS last_invoice_month

-- block: churn_label
-- needs: subscriptions_clean
SELECT customer_id, CASE WHEN bool_or(status = 'canceled') THEN 'churned' ELSE 'retained' END AS churn_label
FROM subscriptions_clean GROUP BY customer_id

-- block: ever_canceled_by_segment
-- needs: churn_label, customers_clean
SELECT c.segment, count(*) AS customers, count(*) FILTER (WHERE l.churn_label = 'churned') AS ever_canceled,
  ((2 * (count(*) FILTER (WHERE l.churn_label = 'churned'))::HUGEINT * 1000 + count(*)) // (2 * count(*)))::DOUBLE / 10 AS rate_pct
FROM churn_label l JOIN customers_clean c USING (customer_id) GROUP BY c.segment

-- block: mrr_by_plan
-- needs: subscriptions_clean, plans_clean
SELECT p.plan_name, s.billing_interval, count(*) AS subscriptions,
  ((2 * sum(s.mrr_cents)::HUGEINT + 100) // 200)::BIGINT AS total_mrr_usd,
  ((2 * sum(s.mrr_cents)::HUGEINT + 100 * count(*)) // (200 * count(*)))::BIGINT AS avg_mrr_usd
FROM subscriptions_clean s JOIN plans_clean p USING (plan_id) WHERE s.status = 'active'
GROUP BY p.plan_name, s.billing_interval

-- block: subscription_events
-- needs: subscriptions_clean, customers_clean
SELECT (SELECT count(*) FROM customers_clean) AS total_customers,
  (SELECT count(*) FROM subscriptions_clean) AS total_subscriptions,
  (SELECT count(*) FROM subscriptions_clean WHERE status = 'active') AS active_subscriptions,
  (SELECT count(*) FROM subscriptions_clean WHERE status = 'canceled') AS canceled_subscriptions,
  (SELECT count(*) FROM (SELECT customer_id FROM subscriptions_clean GROUP BY 1 HAVING count(*) > 1)) AS customers_with_plan_changes,
  (SELECT count(DISTINCT customer_id) FROM (
     SELECT customer_id, started_at,
       lag(canceled_at) OVER (PARTITION BY customer_id ORDER BY started_at, subscription_id) AS prev_cancel
     FROM subscriptions_clean) WHERE prev_cancel IS NOT NULL AND prev_cancel < started_at) AS customers_reactivated

-- block: payment_health_summary
-- needs: payments_clean, invoices_clean, refunds_clean
SELECT 100.0 * count(*) FILTER (WHERE status = 'succeeded') / count(*) AS payment_success_rate_pct,
  100.0 * count(*) FILTER (WHERE status = 'failed') / count(*) AS payment_failure_rate_pct,
  count(*) AS total_payment_attempts,
  (SELECT 100.0 * count(*) FILTER (WHERE status = 'paid') / count(*) FROM invoices_clean) AS invoice_paid_pct,
  (SELECT count(*) FROM refunds_clean) AS refund_records
FROM payments_clean

-- block: ticket_priority_share
-- needs: support_tickets_clean
SELECT priority, n AS tickets, ((2 * n::HUGEINT * 1000 + t) // (2 * t))::DOUBLE / 10 AS pct
FROM (SELECT priority, count(*) AS n, sum(count(*)) OVER () AS t FROM support_tickets_clean GROUP BY priority)
WHERE priority IS NOT NULL

-- block: usage_by_churn
-- needs: product_usage_clean, churn_label
SELECT l.churn_label, count(*) AS usage_rows,
  ((20 * sum(u.features_used_count)::HUGEINT + count(u.features_used_count)) // (2 * count(u.features_used_count)))::DOUBLE / 10 AS avg_features,
  ((20 * sum(u.sessions_count)::HUGEINT + count(u.sessions_count)) // (2 * count(u.sessions_count)))::DOUBLE / 10 AS avg_sessions,
  ((20 * sum(u.active_users)::HUGEINT + count(u.active_users)) // (2 * count(u.active_users)))::DOUBLE / 10 AS avg_active_users
FROM product_usage_clean u JOIN churn_label l USING (customer_id) GROUP BY l.churn_label

-- block: payment_failure_by_churn
-- needs: payments_clean, churn_label
SELECT l.churn_label, count(*) AS payments, count(*) FILTER (WHERE p.status = 'failed') AS failed,
  ((2 * (count(*) FILTER (WHERE p.status = 'failed'))::HUGEINT * 1000 + count(*)) // (2 * count(*)))::DOUBLE / 10 AS failure_rate_pct
FROM payments_clean p JOIN churn_label l USING (customer_id) GROUP BY l.churn_label

-- block: build_all
-- needs: customer_overview, subscription_details, invoice_details, mrr_movement_report, monthly_revenue_overview, cohort_retention, customer_health_scores, churn_risk_segments
SELECT 'customer_overview' AS model_name, count(*) AS row_count FROM customer_overview
UNION ALL SELECT 'subscription_details', count(*) FROM subscription_details
UNION ALL SELECT 'invoice_details', count(*) FROM invoice_details
UNION ALL SELECT 'mrr_movement_report', count(*) FROM mrr_movement_report
UNION ALL SELECT 'monthly_revenue_overview', count(*) FROM monthly_revenue_overview
UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_retention
UNION ALL SELECT 'customer_health_scores', count(*) FROM customer_health_scores
UNION ALL SELECT 'churn_risk_segments', count(*) FROM churn_risk_segments

-- block: model_row_counts
-- needs: build_all
SELECT * FROM build_all

-- block: quarantine_summary
-- needs: load_raw_tables, ingest_quarantine
SELECT q.table_name, q.reason, count(*) AS rows_rejected,
  ((2 * count(*)::HUGEINT * 10000 + max(l.rows_read)) // (2 * max(l.rows_read)))::DOUBLE / 100 AS pct_of_table
FROM ingest_quarantine q JOIN load_raw_tables l USING (table_name)
GROUP BY q.table_name, q.reason

-- block: payment_recovery
-- needs: payments_clean
SELECT date_trunc('month', timezone('UTC', f.attempted_at))::DATE AS month, f.payment_method,
  count(*) AS failed_attempts,
  count(*) FILTER (WHERE f.ok IS NOT NULL) AS recovered_attempts,
  ((2 * (count(*) FILTER (WHERE f.ok IS NOT NULL))::HUGEINT * 1000 + count(*)) // (2 * count(*)))::DOUBLE / 10 AS recovery_rate_pct,
  avg((epoch_us(f.ok) - epoch_us(f.attempted_at)) / 86400000000.0) FILTER (WHERE f.ok IS NOT NULL) AS avg_days_to_recover
FROM (
  SELECT p.*, (SELECT min(s.attempted_at) FROM payments_clean s
               WHERE s.invoice_id = p.invoice_id AND s.status = 'succeeded' AND s.attempted_at > p.attempted_at) AS ok
  FROM payments_clean p WHERE p.status = 'failed'
) f
GROUP BY 1, 2

-- block: discount_cost_by_month
-- needs: invoices_clean, subscriptions_clean, discounts_clean
SELECT date_trunc('month', i.billing_period_start)::DATE AS month, COALESCE(d.discount_type, 'unknown') AS discount_type,
  count(*) AS discounted_invoices, count(DISTINCT i.customer_id) AS customers,
  sum(i.discount_amount_cents)::DOUBLE / 100 AS discount_usd,
  CASE WHEN sum(i.subtotal_cents) <> 0 THEN
    ((2 * sum(i.discount_amount_cents)::HUGEINT * 10000 + sum(i.subtotal_cents)) // (2 * sum(i.subtotal_cents)))::DOUBLE / 100 END AS discount_pct_of_subtotal
FROM invoices_clean i
JOIN subscriptions_clean s USING (subscription_id)
LEFT JOIN discounts_clean d ON d.discount_id = s.discount_id
WHERE i.discount_amount_cents > 0
GROUP BY 1, 2

-- block: seat_utilization
-- needs: mrr_monthly_snapshot, product_usage_clean
SELECT s.customer_id, s.month, s.subscription_id, s.seats, u.active_users,
  CASE WHEN s.seats <> 0 THEN ((2 * u.active_users::HUGEINT * 1000 + s.seats) // (2 * s.seats))::DOUBLE / 10 END AS utilization_pct
FROM mrr_monthly_snapshot s
LEFT JOIN (SELECT customer_id, month, active_users FROM product_usage_clean WHERE product_id = 1 AND day(month) = 1) u
  USING (customer_id, month)
