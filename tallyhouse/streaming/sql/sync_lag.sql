-- Deliveries and their delay, per feed and hour of landing.
SELECT feed, date_trunc('hour', _landed) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (_deleted) AS tombstones, max(_synced) AS max_loaded_at,
       max(floor(date_diff('microsecond', _synced, _landed) / 1e6))::BIGINT AS max_lag_seconds,
       avg(floor(date_diff('microsecond', _synced, _landed) / 1e6)) AS avg_lag_seconds
FROM (SELECT 'account_changes' AS feed, _seq, _synced, _deleted, _landed FROM account_changes
      UNION SELECT 'feedback_changes', _seq, _synced, _deleted, _landed FROM feedback_changes
      UNION SELECT 'session_changes', _seq, _synced, _deleted, _landed FROM session_changes
      UNION SELECT 'issue_changes', _seq, _synced, _deleted, _landed FROM issue_changes)
GROUP BY ALL
