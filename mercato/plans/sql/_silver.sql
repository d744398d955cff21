-- Silver tables and attributed sales, shared by the DuckDB check queries in this folder.
WITH
tx AS (
    SELECT transaction_id, transaction_date, trim(transaction_type, ' ') AS transaction_type,
           abs(amount) AS amount, trim(payment_method, ' ') AS payment_method, trim(entity, ' ') AS entity,
           trim(region, ' ') AS region, trim(account_code, ' ') AS account_code,
           CAST(year(transaction_date) AS INTEGER) AS transaction_year,
           CAST(quarter(transaction_date) AS INTEGER) AS transaction_quarter,
           CAST(month(transaction_date) AS INTEGER) AS transaction_month
    FROM financial_transactions
    WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY transaction_date DESC, loaded_at DESC NULLS LAST, amount DESC,
                 transaction_type ASC NULLS LAST, payment_method ASC NULLS LAST, entity ASC NULLS LAST,
                 region ASC NULLS LAST, account_code ASC NULLS LAST, source_file ASC NULLS LAST) = 1
),
sales AS (SELECT * FROM tx WHERE transaction_type = 'Sale'),
promos AS (
    SELECT promotion_id, trim(product_category, ' ') AS product_category, trim(promotion_type, ' ') AS promotion_type,
           CASE WHEN discount_percentage BETWEEN 0 AND 1 THEN discount_percentage END AS discount_percentage,
           start_date, end_date, trim(region, ' ') AS region,
           CAST(date_diff('day', start_date, end_date) AS INTEGER) AS promotion_duration_days
    FROM promotions_data
    WHERE promotion_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
    QUALIFY row_number() OVER (
        PARTITION BY promotion_id
        ORDER BY start_date ASC, end_date DESC, product_category ASC NULLS LAST, promotion_type ASC NULLS LAST,
                 discount_percentage ASC NULLS LAST, region ASC NULLS LAST) = 1
),
camps AS (
    SELECT campaign_id, trim(campaign_name, ' ') AS campaign_name, trim(campaign_type, ' ') AS campaign_type,
           trim(product_category, ' ') AS product_category, trim(target_audience, ' ') AS target_audience,
           start_date, end_date, trim(region, ' ') AS region,
           CASE WHEN budget > 0 THEN budget END AS budget,
           CASE WHEN reach > 0 THEN reach END AS reach,
           CASE WHEN conversion_rate BETWEEN 0 AND 1 THEN conversion_rate END AS conversion_rate,
           CAST(date_diff('day', start_date, end_date) AS INTEGER) AS campaign_duration_days,
           CASE WHEN reach > 0 AND conversion_rate > 0
                THEN CAST(round(CAST(budget AS DECIMAL(38,12)) / (CAST(reach AS DECIMAL(20,0)) * conversion_rate), 8)
                          AS DECIMAL(24,8)) END AS cost_per_acquisition
    FROM marketing_campaigns
    WHERE campaign_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id
        ORDER BY start_date ASC, end_date DESC, campaign_name ASC NULLS LAST, campaign_type ASC NULLS LAST,
                 product_category ASC NULLS LAST, target_audience ASC NULLS LAST, region ASC NULLS LAST,
                 budget ASC NULLS LAST, reach ASC NULLS LAST, conversion_rate ASC NULLS LAST) = 1
),
sp AS (
    SELECT s.*, CASE WHEN p.promotion_id IS NULL THEN 'Without Promotion' ELSE 'With Promotion' END AS promotion_status,
           p.promotion_id, p.promotion_type, p.discount_percentage
    FROM sales s LEFT JOIN promos p
      ON s.region = p.region AND s.transaction_date BETWEEN p.start_date AND p.end_date
),
sc AS (
    SELECT s.transaction_id, s.transaction_date, s.amount, s.entity, s.region,
           CASE WHEN c.campaign_id IS NULL THEN 'Outside Campaign' ELSE 'During Campaign' END AS campaign_status,
           c.campaign_id, c.campaign_name, c.campaign_type, c.product_category AS campaign_category,
           c.budget AS campaign_budget, c.conversion_rate
    FROM sales s LEFT JOIN camps c
      ON s.region = c.region AND s.transaction_date BETWEEN c.start_date AND c.end_date
)
