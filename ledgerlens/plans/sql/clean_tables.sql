-- Clean tables in DuckDB SQL, for testing the loader and every model that reads
-- clean rows. "First in stored order" is stated without row order: repeated
-- keys in the exports are exact copies, except re-sent customers (first =
-- earliest updated_at) and re-sent usage months (first = earliest created_at).

-- block: products_annotated
SELECT *,
  CASE
    WHEN row_number() OVER (PARTITION BY product_id ORDER BY created_at) > 1 THEN 'duplicate'
    WHEN product_id IS NULL OR product_name IS NULL OR product_type IS NULL OR is_active IS NULL OR created_at IS NULL THEN 'not_null'
    WHEN product_type NOT IN ('core', 'add_on', 'professional_services') THEN 'domain'
  END AS load_reason
FROM products

-- block: products_clean
-- needs: products_annotated
SELECT * EXCLUDE (load_reason) FROM products_annotated WHERE load_reason IS NULL

-- block: plans_annotated
-- needs: products_clean
SELECT p.*,
  CASE
    WHEN row_number() OVER (PARTITION BY p.plan_id ORDER BY p.created_at) > 1 THEN 'duplicate'
    WHEN p.plan_id IS NULL OR p.product_id IS NULL OR p.plan_name IS NULL OR p.billing_interval IS NULL
      OR p.price_cents IS NULL OR p.is_active IS NULL OR p.created_at IS NULL THEN 'not_null'
    WHEN p.billing_interval NOT IN ('monthly', 'annual', 'one_time') THEN 'domain'
    WHEN p.price_cents < 0 THEN 'check'
    WHEN NOT EXISTS (SELECT 1 FROM products_clean x WHERE x.product_id = p.product_id) THEN 'orphan'
  END AS load_reason
FROM plans p

-- block: plans_clean
-- needs: plans_annotated
SELECT * EXCLUDE (load_reason) FROM plans_annotated WHERE load_reason IS NULL

-- block: customers_annotated
SELECT *,
  CASE
    WHEN row_number() OVER (PARTITION BY customer_id ORDER BY updated_at) > 1 THEN 'duplicate'
    WHEN customer_id IS NULL OR company_name IS NULL OR segment IS NULL OR signup_date IS NULL
      OR is_deleted IS NULL OR created_at IS NULL OR updated_at IS NULL THEN 'not_null'
    WHEN segment NOT IN ('smb', 'mid_market', 'enterprise') THEN 'domain'
    WHEN employee_count <= 0 THEN 'check'
  END AS load_reason
FROM customers

-- block: customers_clean
-- needs: customers_annotated
SELECT * EXCLUDE (load_reason) FROM customers_annotated WHERE load_reason IS NULL

-- block: discounts_annotated
-- needs: customers_clean
SELECT d.*,
  CASE
    WHEN row_number() OVER (PARTITION BY d.discount_id ORDER BY d.created_at) > 1 THEN 'duplicate'
    WHEN d.discount_id IS NULL OR d.customer_id IS NULL OR d.discount_type IS NULL OR d.discount_value IS NULL
      OR d.duration IS NULL OR d.created_at IS NULL THEN 'not_null'
    WHEN d.discount_type NOT IN ('percentage', 'fixed_amount') OR d.duration NOT IN ('once', 'repeating', 'forever') THEN 'domain'
    WHEN d.discount_value <= 0 THEN 'check'
    WHEN NOT EXISTS (SELECT 1 FROM customers_clean x WHERE x.customer_id = d.customer_id) THEN 'orphan'
  END AS load_reason
FROM discounts d

-- block: discounts_clean
-- needs: discounts_annotated
SELECT * EXCLUDE (load_reason) FROM discounts_annotated WHERE load_reason IS NULL

-- block: subscriptions_annotated
-- needs: customers_clean, products_clean, plans_clean, discounts_clean
SELECT s.*,
  CASE
    WHEN row_number() OVER (PARTITION BY s.subscription_id ORDER BY s.updated_at) > 1 THEN 'duplicate'
    WHEN s.subscription_id IS NULL OR s.customer_id IS NULL OR s.product_id IS NULL OR s.plan_id IS NULL
      OR s.status IS NULL OR s.billing_interval IS NULL OR s.started_at IS NULL OR s.seats IS NULL
      OR s.mrr_cents IS NULL OR s.created_at IS NULL OR s.updated_at IS NULL THEN 'not_null'
    WHEN s.status NOT IN ('active', 'canceled', 'past_due', 'paused', 'trialing')
      OR s.billing_interval NOT IN ('monthly', 'annual') THEN 'domain'
    WHEN s.seats <= 0 OR s.mrr_cents < 0 OR s.canceled_at <= s.started_at THEN 'check'
    WHEN NOT EXISTS (SELECT 1 FROM customers_clean x WHERE x.customer_id = s.customer_id)
      OR NOT EXISTS (SELECT 1 FROM products_clean x WHERE x.product_id = s.product_id)
      OR NOT EXISTS (SELECT 1 FROM plans_clean x WHERE x.plan_id = s.plan_id)
      OR (s.discount_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM discounts_clean x WHERE x.discount_id = s.discount_id)) THEN 'orphan'
  END AS load_reason
FROM subscriptions s

-- block: subscriptions_clean
-- needs: subscriptions_annotated
SELECT * EXCLUDE (load_reason) FROM subscriptions_annotated WHERE load_reason IS NULL

-- block: subscription_items_annotated
-- needs: subscriptions_clean, plans_clean
SELECT i.*,
  CASE
    WHEN row_number() OVER (PARTITION BY i.item_id ORDER BY i.created_at) > 1 THEN 'duplicate'
    WHEN i.item_id IS NULL OR i.subscription_id IS NULL OR i.plan_id IS NULL OR i.quantity IS NULL
      OR i.unit_price_cents IS NULL OR i.total_price_cents IS NULL OR i.started_at IS NULL OR i.created_at IS NULL THEN 'not_null'
    WHEN i.quantity <= 0 OR i.unit_price_cents < 0 OR i.total_price_cents < 0 THEN 'check'
    WHEN NOT EXISTS (SELECT 1 FROM subscriptions_clean x WHERE x.subscription_id = i.subscription_id)
      OR NOT EXISTS (SELECT 1 FROM plans_clean x WHERE x.plan_id = i.plan_id) THEN 'orphan'
  END AS load_reason
FROM subscription_items i

-- block: subscription_items_clean
-- needs: subscription_items_annotated
SELECT * EXCLUDE (load_reason) FROM subscription_items_annotated WHERE load_reason IS NULL

-- block: invoices_annotated
-- needs: customers_clean, subscriptions_clean
SELECT v.*,
  CASE
    WHEN row_number() OVER (PARTITION BY v.invoice_id ORDER BY v.created_at) > 1
      OR v.invoice_id <> first_value(v.invoice_id) OVER (PARTITION BY v.invoice_number ORDER BY v.created_at, v.invoice_id) THEN 'duplicate'
    WHEN v.invoice_id IS NULL OR v.customer_id IS NULL OR v.subscription_id IS NULL OR v.invoice_number IS NULL
      OR v.status IS NULL OR v.billing_period_start IS NULL OR v.billing_period_end IS NULL
      OR v.subtotal_cents IS NULL OR v.discount_amount_cents IS NULL OR v.tax_cents IS NULL OR v.total_cents IS NULL
      OR v.amount_paid_cents IS NULL OR v.amount_due_cents IS NULL OR v.issued_at IS NULL OR v.created_at IS NULL THEN 'not_null'
    WHEN v.status NOT IN ('draft', 'open', 'paid', 'void', 'uncollectible') THEN 'domain'
    WHEN v.total_cents <= 0 OR v.subtotal_cents < 0 OR v.discount_amount_cents < 0 OR v.tax_cents < 0
      OR v.amount_paid_cents < 0 OR v.amount_due_cents < 0 OR v.billing_period_end < v.billing_period_start THEN 'check'
    WHEN NOT EXISTS (SELECT 1 FROM customers_clean x WHERE x.customer_id = v.customer_id)
      OR NOT EXISTS (SELECT 1 FROM subscriptions_clean x WHERE x.subscription_id = v.subscription_id) THEN 'orphan'
  END AS load_reason
FROM invoices v

-- block: invoices_clean
-- needs: invoices_annotated
SELECT * EXCLUDE (load_reason) FROM invoices_annotated WHERE load_reason IS NULL

-- block: invoice_line_items_annotated
-- needs: invoices_clean, subscription_items_clean
SELECT l.*,
  CASE
    WHEN row_number() OVER (PARTITION BY l.line_item_id ORDER BY l.created_at) > 1 THEN 'duplicate'
    WHEN l.line_item_id IS NULL OR l.invoice_id IS NULL OR l.quantity IS NULL OR l.unit_price_cents IS NULL
      OR l.amount_cents IS NULL OR l.created_at IS NULL THEN 'not_null'
    WHEN l.quantity <= 0 OR l.unit_price_cents < 0 OR l.amount_cents < 0 THEN 'check'
    WHEN NOT EXISTS (SELECT 1 FROM invoices_clean x WHERE x.invoice_id = l.invoice_id)
      OR (l.subscription_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscription_items_clean x WHERE x.item_id = l.subscription_item_id)) THEN 'orphan'
  END AS load_reason
FROM invoice_line_items l

-- block: invoice_line_items_clean
-- needs: invoice_line_items_annotated
SELECT * EXCLUDE (load_reason) FROM invoice_line_items_annotated WHERE load_reason IS NULL

-- block: payments_annotated
-- needs: invoices_clean, customers_clean
SELECT p.*,
  CASE
    WHEN row_number() OVER (PARTITION BY p.payment_id ORDER BY p.created_at) > 1 THEN 'duplicate'
    WHEN p.payment_id IS NULL OR p.invoice_id IS NULL OR p.customer_id IS NULL OR p.amount_cents IS NULL
      OR p.currency IS NULL OR p.status IS NULL OR p.attempted_at IS NULL OR p.created_at IS NULL THEN 'not_null'
    WHEN p.status NOT IN ('succeeded', 'failed', 'pending', 'refunded')
      OR p.payment_method NOT IN ('card', 'ach', 'wire', 'check', 'other') THEN 'domain'
    WHEN p.amount_cents <= 0 THEN 'check'
    WHEN NOT EXISTS (SELECT 1 FROM invoices_clean x WHERE x.invoice_id = p.invoice_id)
      OR NOT EXISTS (SELECT 1 FROM customers_clean x WHERE x.customer_id = p.customer_id) THEN 'orphan'
  END AS load_reason
FROM payments p

-- block: payments_clean
-- needs: payments_annotated
SELECT * EXCLUDE (load_reason) FROM payments_annotated WHERE load_reason IS NULL

-- block: refunds_annotated
-- needs: payments_clean, customers_clean
SELECT r.*,
  CASE
    WHEN row_number() OVER (PARTITION BY r.refund_id ORDER BY r.created_at) > 1 THEN 'duplicate'
    WHEN r.refund_id IS NULL OR r.payment_id IS NULL OR r.customer_id IS NULL OR r.amount_cents IS NULL
      OR r.status IS NULL OR r.issued_at IS NULL OR r.created_at IS NULL THEN 'not_null'
    WHEN r.status NOT IN ('pending', 'succeeded', 'failed') THEN 'domain'
    WHEN r.amount_cents <= 0 THEN 'check'
    WHEN NOT EXISTS (SELECT 1 FROM payments_clean x WHERE x.payment_id = r.payment_id)
      OR NOT EXISTS (SELECT 1 FROM customers_clean x WHERE x.customer_id = r.customer_id) THEN 'orphan'
  END AS load_reason
FROM refunds r

-- block: refunds_clean
-- needs: refunds_annotated
SELECT * EXCLUDE (load_reason) FROM refunds_annotated WHERE load_reason IS NULL

-- block: product_usage_annotated
-- needs: customers_clean, products_clean
SELECT u.*,
  CASE
    WHEN row_number() OVER (PARTITION BY u.usage_id ORDER BY u.created_at) > 1
      OR row_number() OVER (PARTITION BY u.customer_id, u.product_id, u.month ORDER BY u.created_at, u.usage_id) > 1 THEN 'duplicate'
    WHEN u.usage_id IS NULL OR u.customer_id IS NULL OR u.product_id IS NULL OR u.month IS NULL OR u.created_at IS NULL THEN 'not_null'
    WHEN u.active_users < 0 OR u.sessions_count < 0 OR u.features_used_count < 0 OR u.api_calls < 0
      OR u.data_exported_mb < 0 OR u.report_views < 0 THEN 'check'
    WHEN NOT EXISTS (SELECT 1 FROM customers_clean x WHERE x.customer_id = u.customer_id)
      OR NOT EXISTS (SELECT 1 FROM products_clean x WHERE x.product_id = u.product_id) THEN 'orphan'
  END AS load_reason
FROM product_usage u

-- block: product_usage_clean
-- needs: product_usage_annotated
SELECT * EXCLUDE (load_reason) FROM product_usage_annotated WHERE load_reason IS NULL

-- block: support_tickets_annotated
-- needs: customers_clean
SELECT t.*,
  CASE
    WHEN row_number() OVER (PARTITION BY t.ticket_id ORDER BY t.created_at) > 1 THEN 'duplicate'
    WHEN t.ticket_id IS NULL OR t.customer_id IS NULL OR t.opened_at IS NULL OR t.created_at IS NULL THEN 'not_null'
    WHEN t.category NOT IN ('billing', 'technical', 'feature_request', 'onboarding', 'account')
      OR t.priority NOT IN ('low', 'medium', 'high', 'critical')
      OR t.status NOT IN ('open', 'in_progress', 'resolved', 'closed') THEN 'domain'
    WHEN t.csat_score < 1 OR t.csat_score > 5 THEN 'check'
    WHEN NOT EXISTS (SELECT 1 FROM customers_clean x WHERE x.customer_id = t.customer_id) THEN 'orphan'
  END AS load_reason
FROM support_tickets t

-- block: support_tickets_clean
-- needs: support_tickets_annotated
SELECT * EXCLUDE (load_reason) FROM support_tickets_annotated WHERE load_reason IS NULL

-- block: load_raw_tables
-- needs: products_annotated, plans_annotated, customers_annotated, discounts_annotated, subscriptions_annotated, subscription_items_annotated, invoices_annotated, invoice_line_items_annotated, payments_annotated, refunds_annotated, product_usage_annotated, support_tickets_annotated
SELECT 'products' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE load_reason IS NULL)::BIGINT AS rows_loaded, count(load_reason)::BIGINT AS rows_quarantined FROM products_annotated
UNION ALL SELECT 'plans', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM plans_annotated
UNION ALL SELECT 'customers', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM customers_annotated
UNION ALL SELECT 'discounts', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM discounts_annotated
UNION ALL SELECT 'subscriptions', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM subscriptions_annotated
UNION ALL SELECT 'subscription_items', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM subscription_items_annotated
UNION ALL SELECT 'invoices', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM invoices_annotated
UNION ALL SELECT 'invoice_line_items', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM invoice_line_items_annotated
UNION ALL SELECT 'payments', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM payments_annotated
UNION ALL SELECT 'refunds', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM refunds_annotated
UNION ALL SELECT 'product_usage', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM product_usage_annotated
UNION ALL SELECT 'support_tickets', count(*), count(*) FILTER (WHERE load_reason IS NULL), count(load_reason) FROM support_tickets_annotated

-- block: raw_row_counts
-- needs: load_raw_tables
SELECT table_name, rows_loaded AS row_count FROM load_raw_tables

-- block: ingest_quarantine
-- needs: products_annotated, plans_annotated, customers_annotated, discounts_annotated, subscriptions_annotated, subscription_items_annotated, invoices_annotated, invoice_line_items_annotated, payments_annotated, refunds_annotated, product_usage_annotated, support_tickets_annotated
SELECT 'products' AS table_name, product_id::BIGINT AS record_id, load_reason AS reason FROM products_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'plans', plan_id, load_reason FROM plans_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'customers', customer_id, load_reason FROM customers_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'discounts', discount_id, load_reason FROM discounts_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'subscriptions', subscription_id, load_reason FROM subscriptions_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'subscription_items', item_id, load_reason FROM subscription_items_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'invoices', invoice_id, load_reason FROM invoices_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'invoice_line_items', line_item_id, load_reason FROM invoice_line_items_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'payments', payment_id, load_reason FROM payments_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'refunds', refund_id, load_reason FROM refunds_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'product_usage', usage_id, load_reason FROM product_usage_annotated WHERE load_reason IS NOT NULL
UNION ALL SELECT 'support_tickets', ticket_id, load_reason FROM support_tickets_annotated WHERE load_reason IS NOT NULL
