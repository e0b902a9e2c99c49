-- Health scores, risk segments and the profile views in DuckDB SQL. Scores are
-- fractions of integers (activity counted as 10*sessions + api_calls) and are
-- rounded half up from the exact fraction: round1(n/d) = ((20n + d) // 2d) / 10.

-- block: ref_month
-- needs: product_usage_clean
SELECT max(month) AS r FROM product_usage_clean

-- block: health_population
-- needs: core_subs
SELECT customer_id, plan_id, billing_interval, mrr_cents FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC, subscription_id DESC) AS k
  FROM core_subs WHERE status = 'active'
) WHERE k = 1

-- block: health_usage
-- needs: product_usage_clean, ref_month
SELECT u.customer_id,
  sum(10 * u.sessions_count::BIGINT + u.api_calls) FILTER (WHERE u.month > q.r - INTERVAL 3 MONTH AND u.sessions_count IS NOT NULL AND u.api_calls IS NOT NULL) AS rs,
  count(*) FILTER (WHERE u.month > q.r - INTERVAL 3 MONTH AND u.sessions_count IS NOT NULL AND u.api_calls IS NOT NULL) AS rn,
  sum(10 * u.sessions_count::BIGINT + u.api_calls) FILTER (WHERE u.month <= q.r - INTERVAL 3 MONTH AND u.sessions_count IS NOT NULL AND u.api_calls IS NOT NULL) AS ps,
  count(*) FILTER (WHERE u.month <= q.r - INTERVAL 3 MONTH AND u.sessions_count IS NOT NULL AND u.api_calls IS NOT NULL) AS pn,
  sum(u.features_used_count) FILTER (WHERE u.month > q.r - INTERVAL 3 MONTH) AS fs,
  count(u.features_used_count) FILTER (WHERE u.month > q.r - INTERVAL 3 MONTH) AS fn
FROM product_usage_clean u, ref_month q
WHERE u.month > q.r - INTERVAL 6 MONTH
GROUP BY u.customer_id

-- block: health_invoices
-- needs: invoices_clean, ref_month
SELECT i.customer_id, count(*) AS total, count(*) FILTER (WHERE i.status NOT IN ('paid', 'void')) AS unpaid
FROM invoices_clean i, ref_month q WHERE i.billing_period_start > q.r - INTERVAL 6 MONTH GROUP BY 1

-- block: health_tickets
-- needs: support_tickets_clean, ref_month
SELECT t.customer_id,
  count(*) FILTER (WHERE t.priority IN ('high', 'critical') AND t.status NOT IN ('resolved', 'closed')) AS open_hc,
  count(*) FILTER (WHERE t.priority IN ('high', 'critical')) AS hc,
  count(*) AS all_t
FROM support_tickets_clean t, ref_month q
WHERE t.opened_at > timezone('UTC', (q.r - INTERVAL 90 DAY)::TIMESTAMP)
GROUP BY 1

-- block: health_fractions
-- needs: health_population, core_subs, ref_month, health_usage, health_invoices, health_tickets
SELECT p.customer_id, p.plan_id, p.billing_interval, p.mrr_cents, z.tenure_months,
  CASE WHEN COALESCE(u.rn, 0) = 0 THEN 20::HUGEINT
       WHEN COALESCE(u.pn, 0) = 0 THEN 65
       WHEN u.ps = 0 AND u.rs > 0 THEN 65
       WHEN u.ps = 0 THEN 30
       WHEN u.rs::HUGEINT * u.pn >= 2 * u.rn::HUGEINT * u.ps THEN 100
       WHEN u.rs::HUGEINT * u.pn >= u.rn::HUGEINT * u.ps THEN 50 * u.rn::HUGEINT * u.ps + 25 * u.rs::HUGEINT * u.pn
       ELSE 75 * u.rs::HUGEINT * u.pn END AS un,
  CASE WHEN COALESCE(u.rn, 0) = 0 OR COALESCE(u.pn, 0) = 0 OR u.ps = 0
         OR u.rs::HUGEINT * u.pn >= 2 * u.rn::HUGEINT * u.ps THEN 1::HUGEINT
       ELSE u.rn::HUGEINT * u.ps END AS ud,
  CASE WHEN COALESCE(u.fn, 0) = 0 THEN 0::HUGEINT ELSE least(4 * u.fs::HUGEINT, 100 * u.fn::HUGEINT) END AS fnum,
  CASE WHEN COALESCE(u.fn, 0) = 0 THEN 1::HUGEINT ELSE u.fn::HUGEINT END AS fden,
  greatest(0, least(100, CASE WHEN COALESCE(v.total, 0) = 0 THEN 80 ELSE 100 - (100 * v.unpaid) // v.total END)) AS pay,
  greatest(0, least(100, 100 - 25 * COALESCE(t.open_hc, 0) - 10 * COALESCE(t.hc, 0) - 3 * COALESCE(t.all_t, 0))) AS sup,
  greatest(0, least(100, 5 * z.tenure_months)) AS ten
FROM health_population p
JOIN (
  SELECT s.customer_id,
    (date_part('year', age(q.r, min(s.started_at))) * 12 + date_part('month', age(q.r, min(s.started_at))))::INTEGER AS tenure_months
  FROM core_subs s, ref_month q GROUP BY s.customer_id, q.r
) z USING (customer_id)
LEFT JOIN health_usage u USING (customer_id)
LEFT JOIN health_invoices v USING (customer_id)
LEFT JOIN health_tickets t USING (customer_id)

-- block: customer_health_scores
-- needs: health_fractions, customers_clean, plans_clean
SELECT f.customer_id, c.company_name, c.segment, c.industry, p.plan_name, f.billing_interval,
  f.mrr_cents::DOUBLE / 100 AS mrr_usd,
  ((20 * f.un + f.ud) // (2 * f.ud))::DOUBLE / 10 AS usage_score,
  f.pay::DOUBLE AS payment_score,
  f.sup::DOUBLE AS support_score,
  f.ten::DOUBLE AS tenure_score,
  ((20 * f.fnum + f.fden) // (2 * f.fden))::DOUBLE / 10 AS feature_score,
  -- health*10 = (6u + 5p + 4s + 3t + 2f) / 2
  ((2 * (6 * f.un * f.fden + (5 * f.pay + 4 * f.sup + 3 * f.ten) * f.ud * f.fden + 2 * f.fnum * f.ud)
    + 2 * f.ud * f.fden) // (4 * f.ud * f.fden))::DOUBLE / 10 AS health_score,
  f.tenure_months
FROM health_fractions f
LEFT JOIN customers_clean c USING (customer_id)
LEFT JOIN plans_clean p USING (plan_id)

-- block: churn_risk_segments
-- needs: customer_health_scores
SELECT customer_id, company_name, segment, industry, plan_name, billing_interval, mrr_usd, health_score,
  CASE WHEN health_score < 30 THEN 'critical' WHEN health_score < 50 THEN 'high'
       WHEN health_score < 70 THEN 'medium' WHEN health_score < 85 THEN 'low' ELSE 'champion' END AS risk_tier,
  ((usage_score < 40)::INTEGER + (payment_score < 60)::INTEGER + (support_score < 50)::INTEGER
    + (feature_score < 30)::INTEGER + (tenure_months < 3)::INTEGER) AS risk_flag_count,
  usage_score < 40 AS flag_usage_declining,
  payment_score < 60 AS flag_payment_issues,
  support_score < 50 AS flag_support_overloaded,
  feature_score < 30 AS flag_low_feature_adoption,
  tenure_months < 3 AS flag_new_customer_risk,
  usage_score, payment_score, support_score, tenure_score, feature_score, tenure_months,
  CASE WHEN health_score < 50 THEN mrr_usd ELSE 0 END AS mrr_at_risk_usd,
  CASE WHEN health_score < 30 THEN 'Immediate CSM escalation — potential churn within 30 days'
       WHEN health_score < 50 THEN 'Schedule executive business review this month'
       WHEN health_score < 70 THEN 'CSM check-in + feature adoption guidance'
       WHEN health_score < 85 THEN 'Quarterly review — look for expansion opportunity'
       ELSE 'Upsell / case study / referral candidate' END AS recommended_action
FROM customer_health_scores

-- block: customer_overview
-- needs: customers_clean, core_subs, subscriptions_clean, invoices_clean, plans_clean
SELECT c.customer_id, c.company_name, c.segment, c.industry, c.country, c.employee_count, c.signup_date, c.acquired_channel,
  h.first_subscription_month, h.latest_subscription_month,
  a.plan_name AS current_plan, a.billing_interval AS current_billing_interval, a.mrr_cents AS current_mrr_cents,
  a.mrr_cents::DOUBLE / 100 AS current_mrr_usd, a.customer_id IS NOT NULL AS is_active,
  (h.months % 12)::INTEGER AS tenure_months, h.months::INTEGER AS tenure_months_total,
  h.total_subscription_records, h.distinct_plans_used, h.ever_churned,
  b.total_invoices, b.invoiced::DOUBLE / 100 AS total_invoiced_usd, b.paid::DOUBLE / 100 AS total_paid_usd,
  b.unpaid_invoices, b.last_invoice_month
FROM customers_clean c
LEFT JOIN (
  SELECT s.customer_id, p.plan_name, s.billing_interval, s.mrr_cents FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC, subscription_id DESC) AS k
    FROM core_subs WHERE status = 'active') s
  LEFT JOIN plans_clean p USING (plan_id) WHERE s.k = 1
) a USING (customer_id)
LEFT JOIN (
  SELECT customer_id,
    date_trunc('month', min(started_at))::DATE AS first_subscription_month,
    date_trunc('month', max(started_at))::DATE AS latest_subscription_month,
    date_part('year', age(DATE '2025-12-31', date_trunc('month', min(started_at)))) * 12
      + date_part('month', age(DATE '2025-12-31', date_trunc('month', min(started_at)))) AS months,
    count(*) AS total_subscription_records, count(DISTINCT plan_id) AS distinct_plans_used,
    bool_or(status = 'canceled') AS ever_churned
  FROM subscriptions_clean GROUP BY customer_id
) h USING (customer_id)
LEFT JOIN (
  SELECT customer_id, count(DISTINCT invoice_id) AS total_invoices, sum(total_cents) AS invoiced,
    sum(amount_paid_cents) AS paid, count(*) FILTER (WHERE status <> 'paid') AS unpaid_invoices,
    max(billing_period_start) AS last_invoice_month
  FROM invoices_clean GROUP BY customer_id
) b USING (customer_id)
WHERE NOT c.is_deleted

-- block: subscription_details
-- needs: subscriptions_clean, customers_clean, products_clean, plans_clean, discounts_clean
SELECT s.subscription_id, s.customer_id, c.company_name, c.segment, c.industry, pr.product_name, pr.product_type,
  pl.plan_name, s.billing_interval, s.status, s.started_at, s.canceled_at,
  COALESCE(s.canceled_at, DATE '2025-12-31') AS effective_end_date,
  ((date_part('year', age(COALESCE(s.canceled_at, DATE '2025-12-31'), s.started_at)) * 12
    + date_part('month', age(COALESCE(s.canceled_at, DATE '2025-12-31'), s.started_at))) % 12)::INTEGER AS duration_months,
  (date_part('year', age(COALESCE(s.canceled_at, DATE '2025-12-31'), s.started_at)) * 12
    + date_part('month', age(COALESCE(s.canceled_at, DATE '2025-12-31'), s.started_at)))::INTEGER AS duration_months_total,
  s.mrr_cents, s.mrr_cents::DOUBLE / 100 AS mrr_usd, s.seats, s.sub_rank::INTEGER AS sub_rank,
  CASE WHEN s.sub_rank = 1 THEN 'new_customer' WHEN s.mrr_cents > s.prev_mrr THEN 'upgrade'
       WHEN s.mrr_cents < s.prev_mrr THEN 'downgrade' ELSE 'reactivation' END AS subscription_type,
  s.discount_id, d.discount_type, d.discount_value, d.duration AS discount_duration
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at, subscription_id) AS sub_rank,
         lag(mrr_cents) OVER (PARTITION BY customer_id ORDER BY started_at, subscription_id) AS prev_mrr
  FROM subscriptions_clean
) s
LEFT JOIN customers_clean c USING (customer_id)
LEFT JOIN products_clean pr ON pr.product_id = s.product_id
LEFT JOIN plans_clean pl ON pl.plan_id = s.plan_id
LEFT JOIN discounts_clean d ON d.discount_id = s.discount_id

-- block: invoice_details
-- needs: invoices_clean, customers_clean, subscriptions_clean, plans_clean, payments_clean
SELECT i.invoice_id, i.invoice_number, i.customer_id, c.company_name, c.segment, i.subscription_id, pl.plan_name,
  s.billing_interval, i.status AS invoice_status, i.billing_period_start, i.billing_period_end,
  i.issued_at, i.due_at, i.paid_at,
  i.subtotal_cents::DOUBLE / 100 AS subtotal_usd, i.discount_amount_cents::DOUBLE / 100 AS discount_usd,
  i.tax_cents::DOUBLE / 100 AS tax_usd, i.total_cents::DOUBLE / 100 AS total_usd,
  i.amount_paid_cents::DOUBLE / 100 AS amount_paid_usd, i.amount_due_cents::DOUBLE / 100 AS amount_due_usd,
  i.status = 'paid' AS is_paid, i.amount_due_cents > 0 AS has_outstanding_balance,
  trunc((epoch_us(i.paid_at) - epoch_us(i.issued_at)) / 86400000000.0)::INTEGER AS days_to_pay,
  COALESCE(p.n, 0) AS payment_attempts, COALESCE(p.failed, 0) AS failed_payment_attempts
FROM invoices_clean i
JOIN customers_clean c ON c.customer_id = i.customer_id AND NOT c.is_deleted
JOIN subscriptions_clean s ON s.subscription_id = i.subscription_id
JOIN plans_clean pl ON pl.plan_id = s.plan_id
LEFT JOIN (SELECT invoice_id, count(*) AS n, count(*) FILTER (WHERE status = 'failed') AS failed
           FROM payments_clean GROUP BY 1) p ON p.invoice_id = i.invoice_id
