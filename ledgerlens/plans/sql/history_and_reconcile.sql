-- Health history, tier alerts and invoice repricing in DuckDB SQL. The history
-- is written the direct way: a spine of reference months joined to every input
-- row by range conditions.

-- block: history_months
-- needs: ref_month
SELECT unnest(generate_series(TIMESTAMP '2023-07-01', (SELECT r FROM ref_month)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS r

-- block: history_population
-- needs: core_subs, history_months
SELECT customer_id, r, mrr_cents FROM (
  SELECT s.customer_id, m.r, s.mrr_cents,
    row_number() OVER (PARTITION BY s.customer_id, m.r ORDER BY s.started_at DESC, s.subscription_id DESC) AS k
  FROM core_subs s JOIN history_months m
    ON s.started_at < m.r + INTERVAL 1 MONTH AND (s.canceled_at IS NULL OR s.canceled_at >= m.r)
) WHERE k = 1

-- block: history_fractions
-- needs: history_population, core_subs, product_usage_clean, invoices_clean, support_tickets_clean
SELECT p.customer_id, p.r, p.mrr_cents, z.tenure_months,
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
FROM history_population p
JOIN (
  SELECT h.customer_id, h.r,
    (date_part('year', age(h.r, f.first_start)) * 12 + date_part('month', age(h.r, f.first_start)))::INTEGER AS tenure_months
  FROM history_population h JOIN (SELECT customer_id, min(started_at) AS first_start FROM core_subs GROUP BY 1) f USING (customer_id)
) z USING (customer_id, r)
LEFT JOIN (
  SELECT h.customer_id, h.r,
    sum(10 * u.sessions_count::BIGINT + u.api_calls) FILTER (WHERE u.month > h.r - INTERVAL 3 MONTH AND u.sessions_count IS NOT NULL AND u.api_calls IS NOT NULL) AS rs,
    count(*) FILTER (WHERE u.month > h.r - INTERVAL 3 MONTH AND u.sessions_count IS NOT NULL AND u.api_calls IS NOT NULL) AS rn,
    sum(10 * u.sessions_count::BIGINT + u.api_calls) FILTER (WHERE u.month <= h.r - INTERVAL 3 MONTH AND u.sessions_count IS NOT NULL AND u.api_calls IS NOT NULL) AS ps,
    count(*) FILTER (WHERE u.month <= h.r - INTERVAL 3 MONTH AND u.sessions_count IS NOT NULL AND u.api_calls IS NOT NULL) AS pn,
    sum(u.features_used_count) FILTER (WHERE u.month > h.r - INTERVAL 3 MONTH) AS fs,
    count(u.features_used_count) FILTER (WHERE u.month > h.r - INTERVAL 3 MONTH) AS fn
  FROM history_population h JOIN product_usage_clean u
    ON u.customer_id = h.customer_id AND u.month > h.r - INTERVAL 6 MONTH AND u.month <= h.r
  GROUP BY 1, 2
) u USING (customer_id, r)
LEFT JOIN (
  SELECT h.customer_id, h.r, count(*) AS total, count(*) FILTER (WHERE i.status NOT IN ('paid', 'void')) AS unpaid
  FROM history_population h JOIN invoices_clean i
    ON i.customer_id = h.customer_id AND i.billing_period_start > h.r - INTERVAL 6 MONTH
   AND i.billing_period_start < h.r + INTERVAL 1 MONTH
  GROUP BY 1, 2
) v USING (customer_id, r)
LEFT JOIN (
  SELECT h.customer_id, h.r,
    count(*) FILTER (WHERE t.priority IN ('high', 'critical') AND t.status NOT IN ('resolved', 'closed')) AS open_hc,
    count(*) FILTER (WHERE t.priority IN ('high', 'critical')) AS hc, count(*) AS all_t
  FROM history_population h JOIN support_tickets_clean t
    ON t.customer_id = h.customer_id
   AND t.opened_at > timezone('UTC', (h.r - INTERVAL 90 DAY)::TIMESTAMP)
   AND t.opened_at < timezone('UTC', (h.r + INTERVAL 1 MONTH)::TIMESTAMP)
  GROUP BY 1, 2
) t USING (customer_id, r)

-- block: health_history
-- needs: history_fractions
SELECT customer_id, r AS month, health_score,
  CASE WHEN health_score < 30 THEN 'critical' WHEN health_score < 50 THEN 'high'
       WHEN health_score < 70 THEN 'medium' WHEN health_score < 85 THEN 'low' ELSE 'champion' END AS risk_tier,
  mrr_cents::DOUBLE / 100 AS mrr_usd
FROM (
  SELECT *, ((2 * (6 * un * fden + (5 * pay + 4 * sup + 3 * ten) * ud * fden + 2 * fnum * ud)
    + 2 * ud * fden) // (4 * ud * fden))::DOUBLE / 10 AS health_score
  FROM history_fractions
)

-- block: tier_alerts
-- needs: health_history
SELECT c.customer_id, c.month, p.risk_tier AS previous_tier, c.risk_tier,
  CASE WHEN list_position(['critical', 'high', 'medium', 'low', 'champion'], c.risk_tier)
          < list_position(['critical', 'high', 'medium', 'low', 'champion'], p.risk_tier) THEN 'worse' ELSE 'better' END AS direction,
  c.health_score, p.health_score AS previous_health_score
FROM health_history c JOIN health_history p
  ON p.customer_id = c.customer_id AND p.month = (c.month - INTERVAL 1 MONTH)::DATE
WHERE p.risk_tier <> c.risk_tier

-- block: invoice_reconcile
-- needs: invoices_clean, subscriptions_clean, plans_clean, discounts_clean
SELECT invoice_id, field, expected_cents, actual_cents, actual_cents - expected_cents AS difference_cents
FROM (
  SELECT x.invoice_id, f.field, f.expected_cents, f.actual_cents
  FROM (
    SELECT i.invoice_id, i.subtotal_cents, i.discount_amount_cents, i.tax_cents, i.total_cents,
      CASE WHEN s.billing_interval = 'annual' THEN p.price_cents ELSE s.mrr_cents END AS exp_subtotal,
      CASE
        WHEN d.discount_id IS NULL THEN 0
        WHEN NOT (d.duration = 'forever' OR (d.duration = 'once' AND i.n = 0)
                  OR (d.duration = 'repeating' AND d.duration_months IS NOT NULL AND i.n < d.duration_months)) THEN 0
        WHEN d.discount_type = 'percentage' THEN floor((CASE WHEN s.billing_interval = 'annual' THEN p.price_cents ELSE s.mrr_cents END) * d.discount_value / 100)
        ELSE least(CASE WHEN s.billing_interval = 'annual' THEN p.price_cents ELSE s.mrr_cents END, (d.discount_value * 100)::BIGINT)
      END::BIGINT AS exp_discount
    FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY billing_period_start, invoice_id) - 1 AS n FROM invoices_clean) i
    JOIN subscriptions_clean s USING (subscription_id)
    LEFT JOIN plans_clean p ON p.plan_id = s.plan_id
    LEFT JOIN discounts_clean d ON d.discount_id = s.discount_id
  ) x,
  LATERAL (VALUES ('subtotal', x.exp_subtotal::BIGINT, x.subtotal_cents),
                  ('discount', x.exp_discount, x.discount_amount_cents),
                  ('total', (x.subtotal_cents - x.discount_amount_cents + x.tax_cents)::BIGINT, x.total_cents)) f(field, expected_cents, actual_cents)
) WHERE expected_cents IS DISTINCT FROM actual_cents

-- block: stream_usage_rollup
SELECT month, product_id,
  count(*) FILTER (WHERE NOT late AND k = 1) AS customers,
  COALESCE(sum(sessions_count) FILTER (WHERE NOT late AND k = 1), 0) AS sessions_count,
  COALESCE(sum(api_calls) FILTER (WHERE NOT late AND k = 1), 0) AS api_calls,
  COALESCE(sum(report_views) FILTER (WHERE NOT late AND k = 1), 0) AS report_views,
  count(*) FILTER (WHERE late) AS late_rows
FROM (
  SELECT *, created_at >= timezone('UTC', (month + INTERVAL 3 MONTH)::TIMESTAMP) AS late,
    row_number() OVER (PARTITION BY customer_id, product_id, month,
                       created_at >= timezone('UTC', (month + INTERVAL 3 MONTH)::TIMESTAMP)
                       ORDER BY created_at, usage_id) AS k
  FROM product_usage WHERE day(month) = 1
)
GROUP BY month, product_id
