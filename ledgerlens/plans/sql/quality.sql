-- Data-quality checks in DuckDB SQL. Raw checks read the exports after the
-- dedup step only; model checks read the models.

-- block: customers_dedup
-- needs: customers_annotated
SELECT * EXCLUDE (load_reason) FROM customers_annotated WHERE load_reason IS DISTINCT FROM 'duplicate'

-- block: plans_dedup
-- needs: plans_annotated
SELECT * EXCLUDE (load_reason) FROM plans_annotated WHERE load_reason IS DISTINCT FROM 'duplicate'

-- block: subscriptions_dedup
-- needs: subscriptions_annotated
SELECT * EXCLUDE (load_reason) FROM subscriptions_annotated WHERE load_reason IS DISTINCT FROM 'duplicate'

-- block: invoices_dedup
-- needs: invoices_annotated
SELECT * EXCLUDE (load_reason) FROM invoices_annotated WHERE load_reason IS DISTINCT FROM 'duplicate'

-- block: payments_dedup
-- needs: payments_annotated
SELECT * EXCLUDE (load_reason) FROM payments_annotated WHERE load_reason IS DISTINCT FROM 'duplicate'

-- block: refunds_dedup
-- needs: refunds_annotated
SELECT * EXCLUDE (load_reason) FROM refunds_annotated WHERE load_reason IS DISTINCT FROM 'duplicate'

-- block: product_usage_dedup
-- needs: product_usage_annotated
SELECT * EXCLUDE (load_reason) FROM product_usage_annotated WHERE load_reason IS DISTINCT FROM 'duplicate'

-- block: support_tickets_dedup
-- needs: support_tickets_annotated
SELECT * EXCLUDE (load_reason) FROM support_tickets_annotated WHERE load_reason IS DISTINCT FROM 'duplicate'

-- block: dq_movement
-- needs: mrr_movement_report
SELECT 'null_movement_type' AS check_name, count(*) FILTER (WHERE movement_type IS NULL) AS violation_count FROM mrr_movement_report
UNION ALL SELECT 'negative_mrr', count(*) FILTER (WHERE current_mrr_cents < 0) FROM mrr_movement_report
UNION ALL SELECT 'churned_nonzero_mrr', count(*) FILTER (WHERE movement_type = 'churned' AND current_mrr_cents <> 0) FROM mrr_movement_report
UNION ALL SELECT 'active_movement_zero_mrr', count(*) FILTER (WHERE movement_type IN ('new', 'reactivation', 'expansion', 'contraction', 'unchanged') AND current_mrr_cents = 0) FROM mrr_movement_report
UNION ALL SELECT 'expansion_nonpositive_delta', count(*) FILTER (WHERE movement_type = 'expansion' AND mrr_change_cents <= 0) FROM mrr_movement_report
UNION ALL SELECT 'contraction_nonnegative_delta', count(*) FILTER (WHERE movement_type = 'contraction' AND mrr_change_cents >= 0) FROM mrr_movement_report
UNION ALL SELECT 'duplicate_customer_month', count(*) FROM (SELECT customer_id, month FROM mrr_movement_report GROUP BY 1, 2 HAVING count(*) > 1)

-- block: dq_monthly
-- needs: monthly_revenue_overview
SELECT 'negative_mrr_component' AS check_name,
  count(*) FILTER (WHERE new_mrr_usd < 0 OR expansion_mrr_usd < 0 OR contraction_mrr_usd < 0 OR churned_mrr_usd < 0) AS violation_count
FROM monthly_revenue_overview
UNION ALL SELECT 'grr_exceeds_100', count(*) FILTER (WHERE grr_pct > 100.01) FROM monthly_revenue_overview
UNION ALL SELECT 'zero_active_customers', count(*) FILTER (WHERE active_customers = 0) FROM monthly_revenue_overview
UNION ALL SELECT 'mrr_bridge_break', count(*) FROM monthly_revenue_overview m
  LEFT JOIN monthly_revenue_overview p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
  WHERE round(m.total_mrr_usd * 100) <> COALESCE(round(p.total_mrr_usd * 100), 0) + round(m.net_new_mrr_usd * 100)

-- block: dq_cohort
-- needs: cohort_retention
SELECT 'period_zero_not_100pct' AS check_name, count(*) FILTER (WHERE period_number = 0 AND retention_pct <> 100) AS violation_count FROM cohort_retention
UNION ALL SELECT 'retention_out_of_range', count(*) FILTER (WHERE retention_pct < 0 OR retention_pct > 100.01) FROM cohort_retention
UNION ALL SELECT 'zero_cohort_size', count(*) FILTER (WHERE cohort_size <= 0) FROM cohort_retention

-- block: dq_health
-- needs: customer_health_scores, core_subs
SELECT 'health_score_out_of_range' AS check_name, count(*) FILTER (WHERE health_score < 0 OR health_score > 100) AS violation_count FROM customer_health_scores
UNION ALL SELECT 'component_score_out_of_range', count(*) FILTER (WHERE usage_score NOT BETWEEN 0 AND 100 OR payment_score NOT BETWEEN 0 AND 100
    OR support_score NOT BETWEEN 0 AND 100 OR tenure_score NOT BETWEEN 0 AND 100 OR feature_score NOT BETWEEN 0 AND 100) FROM customer_health_scores
UNION ALL SELECT 'duplicate_customer_health', count(*) FROM (SELECT customer_id FROM customer_health_scores GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'active_customer_without_score', count(DISTINCT customer_id) FROM core_subs
  WHERE status = 'active' AND customer_id NOT IN (SELECT customer_id FROM customer_health_scores)

-- block: dq_risk
-- needs: churn_risk_segments
SELECT 'invalid_risk_tier' AS check_name,
  count(*) FILTER (WHERE risk_tier IS NULL OR risk_tier NOT IN ('critical', 'high', 'medium', 'low', 'champion')) AS violation_count FROM churn_risk_segments
UNION ALL SELECT 'invalid_flag_count', count(*) FILTER (WHERE risk_flag_count IS NULL OR risk_flag_count NOT BETWEEN 0 AND 5) FROM churn_risk_segments

-- block: validate_analytics
-- needs: dq_movement, dq_monthly, dq_cohort, dq_health, dq_risk
SELECT 'mrr_movement_report' AS model_name, check_name, violation_count, violation_count = 0 AS passed FROM dq_movement
UNION ALL SELECT 'monthly_revenue_overview', check_name, violation_count, violation_count = 0 FROM dq_monthly
UNION ALL SELECT 'cohort_retention', check_name, violation_count, violation_count = 0 FROM dq_cohort
UNION ALL SELECT 'customer_health_scores', check_name, violation_count, violation_count = 0 FROM dq_health
UNION ALL SELECT 'churn_risk_segments', check_name, violation_count, violation_count = 0 FROM dq_risk

-- block: dq_duplicates
SELECT 'duplicate_pk_products' AS check_name, count(*) - count(DISTINCT product_id) AS violation_count FROM products
UNION ALL SELECT 'duplicate_pk_plans', count(*) - count(DISTINCT plan_id) FROM plans
UNION ALL SELECT 'duplicate_pk_customers', count(*) - count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'duplicate_pk_discounts', count(*) - count(DISTINCT discount_id) FROM discounts
UNION ALL SELECT 'duplicate_pk_subscriptions', count(*) - count(DISTINCT subscription_id) FROM subscriptions
UNION ALL SELECT 'duplicate_pk_subscription_items', count(*) - count(DISTINCT item_id) FROM subscription_items
UNION ALL SELECT 'duplicate_pk_invoices', count(*) - count(DISTINCT invoice_id) FROM invoices
UNION ALL SELECT 'duplicate_pk_invoice_line_items', count(*) - count(DISTINCT line_item_id) FROM invoice_line_items
UNION ALL SELECT 'duplicate_pk_payments', count(*) - count(DISTINCT payment_id) FROM payments
UNION ALL SELECT 'duplicate_pk_refunds', count(*) - count(DISTINCT refund_id) FROM refunds
UNION ALL SELECT 'duplicate_pk_product_usage', count(*) - count(DISTINCT usage_id) FROM product_usage
UNION ALL SELECT 'duplicate_pk_support_tickets', count(*) - count(DISTINCT ticket_id) FROM support_tickets

-- block: dq_fk
-- needs: subscriptions_dedup, customers_dedup, invoices_dedup, payments_dedup, refunds_dedup, product_usage_dedup, support_tickets_dedup, plans_dedup
SELECT 'fk_subscriptions_customers' AS check_name, count(*) AS violation_count FROM subscriptions_dedup s WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_dedup c WHERE c.customer_id = s.customer_id)
UNION ALL SELECT 'fk_invoices_customers', count(*) FROM invoices_dedup s WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_dedup c WHERE c.customer_id = s.customer_id)
UNION ALL SELECT 'fk_invoices_subscriptions', count(*) FROM invoices_dedup s WHERE s.subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscriptions_dedup c WHERE c.subscription_id = s.subscription_id)
UNION ALL SELECT 'fk_payments_invoices', count(*) FROM payments_dedup s WHERE s.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices_dedup c WHERE c.invoice_id = s.invoice_id)
UNION ALL SELECT 'fk_refunds_payments', count(*) FROM refunds_dedup s WHERE s.payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payments_dedup c WHERE c.payment_id = s.payment_id)
UNION ALL SELECT 'fk_product_usage_customers', count(*) FROM product_usage_dedup s WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_dedup c WHERE c.customer_id = s.customer_id)
UNION ALL SELECT 'fk_support_tickets_customers', count(*) FROM support_tickets_dedup s WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_dedup c WHERE c.customer_id = s.customer_id)
UNION ALL SELECT 'fk_subscriptions_plans', count(*) FROM subscriptions_dedup s WHERE s.plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plans_dedup c WHERE c.plan_id = s.plan_id)

-- block: dq_business
-- needs: subscriptions_dedup, invoices_dedup, payments_dedup, product_usage_dedup
SELECT 'negative_mrr' AS check_name, count(*) FILTER (WHERE mrr_cents < 0) AS violation_count FROM subscriptions_dedup
UNION ALL SELECT 'nonpositive_invoice_total', count(*) FILTER (WHERE total_cents <= 0) FROM invoices_dedup
UNION ALL SELECT 'canceled_without_date', count(*) FILTER (WHERE status = 'canceled' AND canceled_at IS NULL) FROM subscriptions_dedup
UNION ALL SELECT 'cancel_not_after_start', count(*) FILTER (WHERE canceled_at <= started_at) FROM subscriptions_dedup
UNION ALL SELECT 'period_end_before_start', count(*) FILTER (WHERE billing_period_end < billing_period_start) FROM invoices_dedup
UNION ALL SELECT 'failed_payment_on_paid_invoice', count(*) FROM payments_dedup p JOIN invoices_dedup i ON i.invoice_id = p.invoice_id
  WHERE p.status = 'failed' AND i.status = 'paid'
    AND NOT EXISTS (SELECT 1 FROM payments_dedup q WHERE q.invoice_id = p.invoice_id AND q.status = 'succeeded')
UNION ALL SELECT 'usage_month_not_first_day', count(*) FILTER (WHERE day(month) <> 1) FROM product_usage_dedup

-- block: dq_domains
-- needs: customers_dedup, subscriptions_dedup, invoices_dedup, payments_dedup, support_tickets_dedup, product_usage_dedup
SELECT 'invalid_segment' AS check_name, count(*) FILTER (WHERE segment IS NULL OR segment NOT IN ('smb', 'mid_market', 'enterprise')) AS violation_count FROM customers_dedup
UNION ALL SELECT 'nonpositive_employee_count', count(*) FILTER (WHERE employee_count <= 0) FROM customers_dedup
UNION ALL SELECT 'missing_customer_fields', count(*) FILTER (WHERE company_name IS NULL OR segment IS NULL OR signup_date IS NULL) FROM customers_dedup
UNION ALL SELECT 'invalid_subscription_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('active', 'canceled', 'past_due', 'paused', 'trialing')) FROM subscriptions_dedup
UNION ALL SELECT 'invalid_billing_interval', count(*) FILTER (WHERE billing_interval IS NULL OR billing_interval NOT IN ('monthly', 'annual')) FROM subscriptions_dedup
UNION ALL SELECT 'invalid_invoice_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('draft', 'open', 'paid', 'void', 'uncollectible')) FROM invoices_dedup
UNION ALL SELECT 'negative_invoice_amount', count(*) FILTER (WHERE subtotal_cents < 0 OR discount_amount_cents < 0 OR tax_cents < 0 OR total_cents < 0 OR amount_paid_cents < 0 OR amount_due_cents < 0) FROM invoices_dedup
UNION ALL SELECT 'invalid_payment_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('succeeded', 'failed', 'pending', 'refunded')) FROM payments_dedup
UNION ALL SELECT 'invalid_payment_method', count(*) FILTER (WHERE payment_method NOT IN ('card', 'ach', 'wire', 'check', 'other')) FROM payments_dedup
UNION ALL SELECT 'missing_payment_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM payments_dedup
UNION ALL SELECT 'invalid_ticket_category', count(*) FILTER (WHERE category NOT IN ('billing', 'technical', 'feature_request', 'onboarding', 'account')) FROM support_tickets_dedup
UNION ALL SELECT 'invalid_ticket_priority', count(*) FILTER (WHERE priority NOT IN ('low', 'medium', 'high', 'critical')) FROM support_tickets_dedup
UNION ALL SELECT 'invalid_ticket_status', count(*) FILTER (WHERE status NOT IN ('open', 'in_progress', 'resolved', 'closed')) FROM support_tickets_dedup
UNION ALL SELECT 'csat_out_of_range', count(*) FILTER (WHERE csat_score < 1 OR csat_score > 5) FROM support_tickets_dedup
UNION ALL SELECT 'negative_usage_count', count(*) FILTER (WHERE active_users < 0 OR sessions_count < 0 OR features_used_count < 0 OR api_calls < 0 OR data_exported_mb < 0 OR report_views < 0) FROM product_usage_dedup

-- block: validate_raw
-- needs: dq_duplicates, dq_fk, dq_business, dq_domains
SELECT 'dq_duplicates' AS source, check_name, violation_count, violation_count = 0 AS passed FROM dq_duplicates
UNION ALL SELECT 'dq_fk', check_name, violation_count, violation_count = 0 FROM dq_fk
UNION ALL SELECT 'dq_business', check_name, violation_count, violation_count = 0 FROM dq_business
UNION ALL SELECT 'dq_domains', check_name, violation_count, violation_count = 0 FROM dq_domains

-- block: dq_signal
-- needs: usage_by_churn, payment_failure_by_churn
SELECT 'churned_lower_feature_usage' AS check_name,
  (SELECT avg_features FROM usage_by_churn WHERE churn_label = 'churned') AS churned_value,
  (SELECT avg_features FROM usage_by_churn WHERE churn_label = 'retained') AS retained_value,
  COALESCE((SELECT avg_features FROM usage_by_churn WHERE churn_label = 'churned') < (SELECT avg_features FROM usage_by_churn WHERE churn_label = 'retained'), false) AS passed
UNION ALL
SELECT 'churned_higher_payment_failure',
  (SELECT failure_rate_pct FROM payment_failure_by_churn WHERE churn_label = 'churned'),
  (SELECT failure_rate_pct FROM payment_failure_by_churn WHERE churn_label = 'retained'),
  COALESCE((SELECT failure_rate_pct FROM payment_failure_by_churn WHERE churn_label = 'churned') > (SELECT failure_rate_pct FROM payment_failure_by_churn WHERE churn_label = 'retained'), false)

-- block: ingest_dedup
SELECT 'products' AS table_name, count(*) AS rows_read, count(DISTINCT product_id) AS rows_kept,
  (SELECT count(*) FROM (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys FROM products
UNION ALL SELECT 'plans', count(*), count(DISTINCT plan_id), (SELECT count(*) FROM (SELECT plan_id FROM plans GROUP BY 1 HAVING count(*) > 1)) FROM plans
UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id), (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1)) FROM customers
UNION ALL SELECT 'discounts', count(*), count(DISTINCT discount_id), (SELECT count(*) FROM (SELECT discount_id FROM discounts GROUP BY 1 HAVING count(*) > 1)) FROM discounts
UNION ALL SELECT 'subscriptions', count(*), count(DISTINCT subscription_id), (SELECT count(*) FROM (SELECT subscription_id FROM subscriptions GROUP BY 1 HAVING count(*) > 1)) FROM subscriptions
UNION ALL SELECT 'subscription_items', count(*), count(DISTINCT item_id), (SELECT count(*) FROM (SELECT item_id FROM subscription_items GROUP BY 1 HAVING count(*) > 1)) FROM subscription_items
UNION ALL SELECT 'invoices', count(*), count(DISTINCT invoice_id), (SELECT count(*) FROM (SELECT invoice_id FROM invoices GROUP BY 1 HAVING count(*) > 1)) FROM invoices
UNION ALL SELECT 'invoice_line_items', count(*), count(DISTINCT line_item_id), (SELECT count(*) FROM (SELECT line_item_id FROM invoice_line_items GROUP BY 1 HAVING count(*) > 1)) FROM invoice_line_items
UNION ALL SELECT 'payments', count(*), count(DISTINCT payment_id), (SELECT count(*) FROM (SELECT payment_id FROM payments GROUP BY 1 HAVING count(*) > 1)) FROM payments
UNION ALL SELECT 'refunds', count(*), count(DISTINCT refund_id), (SELECT count(*) FROM (SELECT refund_id FROM refunds GROUP BY 1 HAVING count(*) > 1)) FROM refunds
UNION ALL SELECT 'product_usage', count(*), (SELECT count(*) FROM (SELECT DISTINCT customer_id, product_id, month FROM product_usage)),
  (SELECT count(*) FROM (SELECT usage_id FROM product_usage GROUP BY 1 HAVING count(*) > 1)) FROM product_usage
UNION ALL SELECT 'support_tickets', count(*), count(DISTINCT ticket_id), (SELECT count(*) FROM (SELECT ticket_id FROM support_tickets GROUP BY 1 HAVING count(*) > 1)) FROM support_tickets
