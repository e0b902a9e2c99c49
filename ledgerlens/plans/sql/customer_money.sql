-- Receivables, billing issues, paid value by channel and customer versions in
-- DuckDB SQL, written the direct way: month ends and billing periods are joined to
-- invoices by range conditions.

-- block: month_ends
-- needs: invoices_clean
SELECT m::DATE AS month, (m + INTERVAL 1 MONTH)::TIMESTAMP AS e
FROM (SELECT unnest(generate_series(date_trunc('month', min(issued_at)::TIMESTAMP), date_trunc('month', max(issued_at)::TIMESTAMP), INTERVAL 1 MONTH)) AS m
      FROM invoices_clean WHERE status NOT IN ('draft', 'void'))

-- block: owed
-- needs: month_ends, invoices_clean
SELECT m.month, m.e, i.customer_id, i.status,
  CASE WHEN i.status = 'paid' THEN i.total_cents ELSE i.amount_due_cents END AS cents,
  COALESCE(i.due_at::TIMESTAMP, i.issued_at::TIMESTAMP + INTERVAL 720 HOUR) AS due
FROM month_ends m JOIN invoices_clean i ON i.issued_at::TIMESTAMP < m.e
WHERE i.status IN ('open', 'uncollectible') OR (i.status = 'paid' AND NOT COALESCE(i.paid_at, i.issued_at)::TIMESTAMP < m.e)

-- block: receivables_aging
-- needs: owed
SELECT month, customer_id, sum(cents)::BIGINT AS owed_cents,
  COALESCE(sum(cents) FILTER (WHERE due >= e), 0)::BIGINT AS not_due_cents,
  COALESCE(sum(cents) FILTER (WHERE due < e AND e - due <= INTERVAL 720 HOUR), 0)::BIGINT AS overdue_30_cents,
  COALESCE(sum(cents) FILTER (WHERE e - due > INTERVAL 720 HOUR AND e - due <= INTERVAL 1440 HOUR), 0)::BIGINT AS overdue_60_cents,
  COALESCE(sum(cents) FILTER (WHERE e - due > INTERVAL 1440 HOUR AND e - due <= INTERVAL 2160 HOUR), 0)::BIGINT AS overdue_90_cents,
  COALESCE(sum(cents) FILTER (WHERE e - due > INTERVAL 2160 HOUR), 0)::BIGINT AS overdue_older_cents,
  COALESCE(sum(cents) FILTER (WHERE status = 'uncollectible'), 0)::BIGINT AS uncollectible_cents
FROM owed GROUP BY 1, 2 HAVING sum(cents) > 0

-- block: billable_periods
-- needs: subscriptions_clean
SELECT subscription_id, customer_id, plan_id, billing_interval, mrr_cents, (started_at + to_months(k::INT))::DATE AS period_start
FROM subscriptions_clean, generate_series(0, 1200) AS months(k)
WHERE mrr_cents > 0 AND status <> 'trialing' AND NOT (status = 'canceled' AND canceled_at IS NULL)
  AND (billing_interval = 'monthly' OR k % 12 = 0)
  AND started_at + to_months(k::INT) <= DATE '2025-12-31'
  AND (canceled_at IS NULL OR started_at + to_months(k::INT) < canceled_at)

-- block: revenue_leakage
-- needs: billable_periods, subscriptions_clean, plans_clean, invoices_clean, invoice_line_items_clean
SELECT 'not_invoiced' AS issue, b.subscription_id, b.period_start, b.customer_id,
  CASE WHEN b.billing_interval = 'annual' THEN p.price_cents ELSE b.mrr_cents END::BIGINT AS amount_cents
FROM billable_periods b LEFT JOIN plans_clean p USING (plan_id)
WHERE NOT EXISTS (SELECT 1 FROM invoices_clean i
                  WHERE i.subscription_id = b.subscription_id AND b.period_start BETWEEN i.billing_period_start AND i.billing_period_end)
UNION ALL
SELECT 'after_cancellation', s.subscription_id, i.billing_period_start, s.customer_id, sum(i.discount_amount_cents - i.subtotal_cents)::BIGINT
FROM invoices_clean i JOIN subscriptions_clean s USING (subscription_id)
WHERE i.status NOT IN ('draft', 'void') AND i.billing_period_start >= s.canceled_at
GROUP BY ALL
UNION ALL
SELECT 'line_items', s.subscription_id, i.billing_period_start, s.customer_id, sum(l.cents - i.subtotal_cents)::BIGINT
FROM invoices_clean i JOIN subscriptions_clean s USING (subscription_id)
JOIN (SELECT invoice_id, sum(amount_cents) AS cents FROM invoice_line_items_clean GROUP BY 1) l USING (invoice_id)
WHERE i.status NOT IN ('draft', 'void') AND l.cents <> i.subtotal_cents
GROUP BY ALL

-- block: money_by_customer
-- needs: payments_clean, refunds_clean
SELECT customer_id, attempted_at::TIMESTAMP AS at, amount_cents AS cents FROM payments_clean WHERE status IN ('succeeded', 'refunded')
UNION ALL SELECT customer_id, issued_at::TIMESTAMP, -amount_cents FROM refunds_clean WHERE status = 'succeeded'

-- block: customer_months
-- needs: customers_clean
SELECT customer_id, COALESCE(acquired_channel, 'unknown') AS channel, n, (date_trunc('month', signup_date) + to_months(n::INT))::DATE AS month
FROM customers_clean, generate_series(0, 1200) AS months(n)
WHERE date_trunc('month', signup_date) + to_months(n::INT) <= DATE '2025-12-01'

-- block: paid_value_by_channel
-- needs: customer_months, money_by_customer
SELECT channel, n::INT AS month_number, customers, usd AS net_paid_usd, sum(usd / customers) OVER (PARTITION BY channel ORDER BY n) AS paid_per_customer_usd
FROM (SELECT c.channel, c.n, count(DISTINCT c.customer_id) AS customers, COALESCE(sum(m.cents), 0) / 100.0 AS usd
      FROM customer_months c LEFT JOIN money_by_customer m ON m.customer_id = c.customer_id
        AND (date_trunc('month', m.at) = c.month OR (c.n = 0 AND m.at < c.month))
      GROUP BY 1, 2)

-- block: customer_states
SELECT DISTINCT ON (customer_id, updated_at) *,
  {'company_name': company_name, 'industry': industry, 'segment': segment, 'employee_count': employee_count, 'country': country, 'city': city, 'signup_date': signup_date, 'acquired_channel': acquired_channel, 'account_owner': account_owner, 'is_deleted': is_deleted} AS state
FROM customers

-- block: customer_starts
-- needs: customer_states
SELECT * FROM (
  SELECT *, lag(state) OVER w AS b, row_number() OVER w AS place
  FROM customer_states WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))
WHERE place = 1 OR state IS DISTINCT FROM b

-- block: customer_history
-- needs: customer_starts
SELECT customer_id, version::INT AS version, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
  CASE WHEN version > 1 THEN concat_ws(',',
    CASE WHEN company_name IS DISTINCT FROM b.company_name THEN 'company_name' END,
    CASE WHEN industry IS DISTINCT FROM b.industry THEN 'industry' END,
    CASE WHEN segment IS DISTINCT FROM b.segment THEN 'segment' END,
    CASE WHEN employee_count IS DISTINCT FROM b.employee_count THEN 'employee_count' END,
    CASE WHEN country IS DISTINCT FROM b.country THEN 'country' END,
    CASE WHEN city IS DISTINCT FROM b.city THEN 'city' END,
    CASE WHEN signup_date IS DISTINCT FROM b.signup_date THEN 'signup_date' END,
    CASE WHEN acquired_channel IS DISTINCT FROM b.acquired_channel THEN 'acquired_channel' END,
    CASE WHEN account_owner IS DISTINCT FROM b.account_owner THEN 'account_owner' END,
    CASE WHEN is_deleted IS DISTINCT FROM b.is_deleted THEN 'is_deleted' END) END AS changed_columns,
  company_name, industry, segment, employee_count, country, city, signup_date, acquired_channel, account_owner, is_deleted
FROM (SELECT *, row_number() OVER w AS version, CASE WHEN row_number() OVER w = 1 THEN least(updated_at, created_at) ELSE updated_at END AS valid_from
      FROM customer_starts WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))
WINDOW w AS (PARTITION BY customer_id ORDER BY version)
