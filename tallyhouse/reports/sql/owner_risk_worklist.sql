-- Each owner's ten largest accounts that aren't healthy.
-- uses: customer_360
SELECT owner_id,
       row_number() OVER (PARTITION BY owner_id ORDER BY c.annual_revenue DESC NULLS LAST,
                          customer_health_score, account_id)::INTEGER AS list_position,
       account_id, account_name, c.annual_revenue, customer_health_score, health_tier
FROM customer_360 c
JOIN crm_accounts ON id = account_id
WHERE health_tier <> 'Healthy'
QUALIFY list_position <= 10
