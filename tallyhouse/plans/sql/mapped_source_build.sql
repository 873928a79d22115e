-- The tables of a full build, each staging table with the freshness of its source.
-- uses: full_build, staging_build, source_freshness
SELECT table_name, row_count, control_total, max_loaded_at, age_seconds
FROM full_build
LEFT JOIN staging_build USING (table_name)
LEFT JOIN source_freshness USING (source)
