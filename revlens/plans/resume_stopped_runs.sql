-- resume stopped runs: unsaved runs, last attempt, first stage to redo (DuckDB dialect)
WITH log AS (SELECT DISTINCT * FROM run_log),
per AS (
  SELECT run_id, max(attempt) AS last_attempt, bool_or(stage = 'save' AND status = 'ok') AS done
  FROM log GROUP BY run_id
),
stages(stage, ord) AS (VALUES ('load', 1), ('analyze', 2), ('charts', 3), ('report', 4), ('save', 5)),
todo AS (
  SELECT r.run_id, p.last_attempt
  FROM analysis_runs r LEFT JOIN per p USING (run_id)
  WHERE NOT COALESCE(p.done, false)
),
resume AS (
  SELECT t.run_id, t.last_attempt,
         (SELECT s.stage FROM stages s
          WHERE NOT EXISTS (SELECT 1 FROM log l WHERE l.run_id = t.run_id AND l.attempt = t.last_attempt
                            AND l.stage = s.stage AND l.status = 'ok')
          ORDER BY s.ord LIMIT 1) AS resume_stage
  FROM todo t
)
SELECT run_id, CAST(last_attempt AS INTEGER) AS last_attempt, resume_stage,
       COALESCE(EXISTS (SELECT 1 FROM log l WHERE l.run_id = resume.run_id AND l.attempt = resume.last_attempt
                        AND l.stage = resume.resume_stage AND l.status = 'started')
                AND NOT EXISTS (SELECT 1 FROM log l WHERE l.run_id = resume.run_id AND l.attempt = resume.last_attempt
                                AND l.stage = resume.resume_stage AND l.status = 'failed'), false) AS stopped_silently
FROM resume
