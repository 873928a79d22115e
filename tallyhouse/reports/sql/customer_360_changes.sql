-- Per column of the customer mart: how the feeds change it, with both sides on 1 April 2024.
-- uses: customer_states
WITH cells AS (
    FROM (SELECT COLUMNS(*)::TEXT
          FROM (SELECT * REPLACE (DATE '2024-04-01' - account_created_at::DATE AS account_age_days)
                FROM customer_states UNION ALL BY NAME SELECT 'names only' AS state))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (state, account_id)))
), paired AS (
    SELECT column_name, bool_or(state = 'before') AS existed, bool_or(state = 'after') AS remains,
           max(value) FILTER (state = 'before') AS was, max(value) FILTER (state = 'after') AS now,
           existed AND remains AS shared
    FROM cells GROUP BY column_name, account_id
)
SELECT column_name, count(*) FILTER (shared AND was IS DISTINCT FROM now) AS changed,
       count(now) FILTER (shared AND was IS NULL) AS filled,
       count(was) FILTER (shared AND now IS NULL) AS emptied,
       count(*) FILTER (shared) AS shared_rows,
       count(*) FILTER (remains AND NOT existed) AS added_rows,
       count(*) FILTER (existed AND NOT remains) AS removed_rows
FROM paired
GROUP BY column_name
