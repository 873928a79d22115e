-- Accounts whose tier differs before and after the feeds.
-- uses: customer_states
SELECT account_id, b.health_tier AS tier_before, a.health_tier AS tier_after,
       b.customer_health_score AS score_before, a.customer_health_score AS score_after,
       CASE WHEN tier_before IS NULL THEN 'new' WHEN tier_after IS NULL THEN 'gone'
            WHEN tier_after = 'Healthy' OR tier_before = 'Critical' THEN 'up'
            ELSE 'down' END AS move
FROM (FROM customer_states WHERE state = 'before') b
FULL JOIN (FROM customer_states WHERE state = 'after') a USING (account_id)
WHERE tier_before IS DISTINCT FROM tier_after
