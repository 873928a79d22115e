-- All sessions, with the sign-in time that their id holds, if any.
SELECT *, CASE WHEN regexp_full_match(_id, '[0-9a-fA-F]{24}')
               THEN make_timestamp(('0x' || _id[:8])::BIGINT * 1000000) END AS signed_in_at
FROM login_sessions
