-- Live accounts as of 1 March 2024.
SELECT id AS account_id, name AS account_name, type AS account_type, owner_id,
       parent_id AS parent_account_id, industry, annual_revenue, number_of_employees,
       CAST(NULL AS INTEGER) AS year_started,
       COLUMNS('^billing_'), phone, website, account_source,
       CAST(NULL AS TEXT) AS rating, CAST(NULL AS TEXT) AS currency_iso_code,
       CAST(NULL AS TEXT) AS customer_priority, CAST(NULL AS TEXT) AS sla_tier,
       CAST(NULL AS TEXT) AS sla_serial_number, CAST(NULL AS DATE) AS sla_expiration_date,
       CAST(NULL AS BOOLEAN) AS upsell_opportunity, CAST(NULL AS INTEGER) AS number_of_locations,
       false AS is_active,
       DATE '2024-03-01' - created_date::DATE AS account_age_days,
       created_date AS created_at, last_modified_date AS last_modified_at,
       last_activity_date::TIMESTAMP AS last_activity_date, last_viewed_date, _synced AS synced_at
FROM crm_accounts
WHERE is_deleted IS NOT TRUE AND _deleted IS NOT TRUE
