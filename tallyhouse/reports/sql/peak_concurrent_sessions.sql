-- The most sessions that each user had open at once, and the first instant of it.
-- uses: timed_sessions
WITH spans AS (
    FROM timed_sessions
    WHERE user_id IS NOT NULL AND signed_in_at IS NOT NULL
      AND (_deleted IS NOT TRUE OR _synced > signed_in_at)
), swept AS (
    SELECT user_id, moment, count(*) FILTER (step = 1) AS started,
           sum(sum(step)) OVER (PARTITION BY user_id ORDER BY moment
                                ROWS UNBOUNDED PRECEDING)::BIGINT AS open
    FROM (SELECT user_id, signed_in_at AS moment, 1 AS step FROM spans
          UNION ALL SELECT user_id, _synced, -1 FROM spans WHERE _deleted)
    GROUP BY user_id, moment
)
SELECT user_id, sum(started)::BIGINT AS sessions, max(open) AS peak_sessions,
       arg_min(moment, (-open, moment)) AS peak_at
FROM swept
GROUP BY user_id
