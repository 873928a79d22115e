-- Each assignee against their peers. `gap` is the distance from their mean in tenths of a day,
-- times their number.
-- uses: assignee_measures
SELECT *, avg(avg_days_to_resolve) OVER team AS team_avg_days_to_resolve,
       count(tenths) OVER team AS peers, tenths * peers - sum(tenths) OVER team AS gap,
       (2 * gap + sign(gap) * peers) // (2 * nullif(peers, 0)) / 10 AS days_vs_team_avg,
       ['Faster than average', 'On par', 'Slower than average'][ifnull(sign(gap), 0) + 2]
           AS speed_vs_team,
       CASE WHEN resolution_rate_pct < 60 THEN 'Needs Attention'
            WHEN resolution_rate_pct >= 80 AND gap <= 0 THEN 'High Performer'
            ELSE 'On Track' END AS performance_tier
FROM (SELECT *, (avg_days_to_resolve * 10)::BIGINT AS tenths FROM assignee_measures)
WHERE assignee IS NOT NULL
WINDOW team AS (PARTITION BY per_project, project_id)
