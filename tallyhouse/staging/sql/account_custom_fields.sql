-- The custom fields of each account whose newest version is live.
-- uses: account_timeline
SELECT id AS account_id, rating, sla_c AS sla_tier, customer_priority_c AS customer_priority,
       coalesce(lower(trim(active_c, ' ')) IN ('yes', 'true'), false) AS is_active,
       _seq IS NOT NULL AS fields_synced
FROM account_timeline
QUALIFY _synced = max(_synced) OVER (PARTITION BY id)
    AND is_deleted IS NOT TRUE AND _deleted IS NOT TRUE
