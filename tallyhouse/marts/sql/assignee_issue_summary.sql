-- Issue measures per assignee.
-- uses: assignee_measures
SELECT * EXCLUDE (per_project, project_id) FROM assignee_measures WHERE NOT per_project
