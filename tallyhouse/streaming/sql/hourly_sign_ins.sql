-- Distinct sessions and users in the feed, per hour of sign-in.
SELECT date_trunc('hour', make_timestamp(('0x' || _id[:8])::BIGINT * 1000000)) AS hour_start,
       count(DISTINCT _id) AS sign_ins, count(DISTINCT user_id) AS users
FROM session_changes
WHERE _deleted IS NOT TRUE AND regexp_full_match(_id, '[0-9a-fA-F]{24}')
GROUP BY ALL
