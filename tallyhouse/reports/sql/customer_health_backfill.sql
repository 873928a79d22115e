-- Each account's owner and health at the end of every month from March 2023 to February 2024.
-- uses: full_account_history, timed_sessions
WITH owned AS (
    SELECT cut_off, account_id, owner_id
    FROM range(TIMESTAMP '2023-04-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) months(cut_off)
    JOIN full_account_history ON valid_from < cut_off AND ifnull(valid_to, 'infinity') >= cut_off
), rated AS (
    SELECT cut_off, account_id, count(*) AS reviews,
           (200 * sum(rating) + sign(sum(rating)) * count(rating))
               // (2 * nullif(count(rating), 0)) / 100 AS avg_rating,
           (count(*) FILTER (rating > 3) / reviews * 100)::TEXT::DECIMAL(9, 1)::DOUBLE AS share
    FROM owned JOIN user_feedback ON customer_id = account_id AND feedback_date < cut_off
    WHERE _deleted IS NOT TRUE GROUP BY cut_off, account_id
), active AS (
    SELECT cut_off, account_id, count(*) AS sessions
    FROM owned JOIN timed_sessions ON user_id = account_id AND signed_in_at < cut_off
    WHERE _deleted IS NOT TRUE OR _synced >= cut_off GROUP BY cut_off, account_id
)
SELECT strftime(cut_off - INTERVAL 1 DAY, '%Y-%m') AS fiscal_month, account_id, owner_id,
       ifnull(reviews, 0) AS total_feedback_count, avg_rating,
       ifnull(share, 0) AS positive_feedback_pct, ifnull(sessions, 0) AS active_session_count,
       round(10 * least(ifnull(avg_rating, 0), 5)::DECIMAL(14, 2)
             + 0.3 * positive_feedback_pct::DECIMAL(4, 1)
             + 2 * least(active_session_count, 10), 1)::DOUBLE AS customer_health_score,
       CASE WHEN customer_health_score < 50 THEN 'Critical'
            WHEN customer_health_score < 75 THEN 'At Risk' ELSE 'Healthy' END AS health_tier
FROM owned
LEFT JOIN rated USING (cut_off, account_id)
LEFT JOIN active USING (cut_off, account_id)
