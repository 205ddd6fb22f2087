-- Warehouse layers as common table expressions (DuckDB dialect), the
-- independent statement of the raw, staging, dimension and fact rules that
-- DuckDB statements of the views build on.
raw_revenue AS (
    SELECT * FROM revenue_txns WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, src_file, src_line) = 1
),
raw_subscriptions AS (
    SELECT * FROM subscriptions WHERE subscription_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY landed_at, src_file, src_line) = 1
),
raw_usage AS (
    SELECT * FROM cloud_usage WHERE usage_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY landed_at, src_file, src_line) = 1
),
raw_tickets AS (
    SELECT * FROM support_tickets WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY landed_at, src_file, src_line) = 1
),
accepted_accounts AS (
    SELECT DISTINCT ON (src_file, src_line) * FROM accounts
    WHERE customer_name IS NOT NULL
      AND customer_segment IN ('SMB', 'Mid-Market', 'Enterprise', 'Strategic')
      AND country_code IN (SELECT country_code FROM countries)
      AND region_code IN (SELECT region_code FROM market_regions)
),
first_accepted AS (
    SELECT * FROM accepted_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, src_file, src_line) = 1
),
last_accepted AS (
    SELECT * FROM accepted_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, src_file DESC, src_line DESC) = 1
),
customer_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY f.landed_at, f.src_file, f.src_line) AS BIGINT) AS customer_key,
           l.customer_id, l.customer_name, l.industry, l.customer_segment, l.country_code, l.region_code,
           l.employee_band, l.annual_revenue_band, l.acquisition_channel, f.signup_date, l.customer_status,
           CASE WHEN lower(trim(l.is_ai_customer)) IN ('true', 't', '1', 'yes', 'y') THEN TRUE
                WHEN lower(trim(l.is_ai_customer)) IN ('false', 'f', '0', 'no', 'n') THEN FALSE END AS is_ai_customer,
           f.landed_at AS first_loaded_at, l.landed_at AS updated_at
    FROM first_accepted f JOIN last_accepted l USING (customer_id)
),
fact_revenue AS (
    SELECT r.transaction_id, r.transaction_date, d.customer_key, r.customer_id, r.product_code, r.region_code,
           r.currency_code, r.quantity, r.gross_revenue_local, r.discount_local, r.net_revenue_local,
           r.fx_rate_to_usd, r.net_revenue_usd, r.estimated_cost_usd, r.gross_profit_usd, r.revenue_type
    FROM raw_revenue r JOIN customer_dim d ON d.customer_id = r.customer_id
    WHERE r.transaction_date IS NOT NULL AND r.net_revenue_usd >= 0
      AND r.product_code IN (SELECT product_code FROM products)
      AND r.region_code IN (SELECT region_code FROM market_regions)
      AND r.currency_code IN (SELECT currency_code FROM countries)
),
fact_subscription AS (
    SELECT s.subscription_id, d.customer_key, s.customer_id, s.product_code, s.start_date, s.end_date,
           s.billing_frequency, s.contract_value_usd, s.seats, s.subscription_status,
           CASE WHEN lower(trim(s.auto_renew)) IN ('true', 't', '1', 'yes', 'y') THEN TRUE
                WHEN lower(trim(s.auto_renew)) IN ('false', 'f', '0', 'no', 'n') THEN FALSE END AS auto_renew
    FROM raw_subscriptions s JOIN customer_dim d ON d.customer_id = s.customer_id
    WHERE s.contract_value_usd >= 0 AND s.product_code IN (SELECT product_code FROM products)
),
fact_usage AS (
    SELECT u.usage_id, u.usage_date, d.customer_key, u.customer_id, u.product_code, u.region_code,
           CASE WHEN u.datacenter_code IN (SELECT datacenter_code FROM datacenters) THEN u.datacenter_code END
               AS datacenter_code,
           u.compute_hours, u.storage_gb, u.network_gb, u.ai_tokens_million, u.requests_count,
           u.failed_requests, u.estimated_cost_usd, u.carbon_estimate_kg
    FROM raw_usage u JOIN customer_dim d ON d.customer_id = u.customer_id
    WHERE u.usage_date IS NOT NULL AND u.compute_hours >= 0 AND u.storage_gb >= 0 AND u.network_gb >= 0
      AND u.product_code IN (SELECT product_code FROM products)
      AND u.region_code IN (SELECT region_code FROM market_regions)
),
fact_tickets AS (
    SELECT t.ticket_id, d.customer_key, t.customer_id,
           CASE WHEN t.product_code IN (SELECT product_code FROM products) THEN t.product_code END AS product_code,
           t.opened_date, t.closed_date, t.severity, t.category, t.resolution_hours, t.sla_target_hours,
           t.sla_met, t.reopened, t.customer_satisfaction
    FROM raw_tickets t JOIN customer_dim d ON d.customer_id = t.customer_id
    WHERE t.severity IN ('SEV1', 'SEV2', 'SEV3', 'SEV4')
)
