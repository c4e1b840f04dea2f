-- run status: attempts, state and last event per analysis run (DuckDB dialect)
WITH log AS (SELECT DISTINCT * FROM run_log),
att AS (
  SELECT run_id, attempt, bool_or(stage = 'save' AND status = 'ok') AS saved,
         bool_or(status = 'failed') AS failed, max(logged_at) AS last_at
  FROM log GROUP BY run_id, attempt
),
per AS (
  SELECT run_id, COUNT(*) AS attempts, bool_or(saved) AS done, max(last_at) AS last_at,
         arg_max(failed, attempt) AS last_failed
  FROM att GROUP BY run_id
)
SELECT r.run_id, CAST(COALESCE(p.attempts, 0) AS INTEGER) AS attempts,
       CASE WHEN p.done THEN 'done' WHEN p.last_failed THEN 'failed'
            WHEN p.attempts > 0 THEN 'stopped' ELSE 'never_started' END AS state,
       p.last_at AS last_event_at
FROM analysis_runs r LEFT JOIN per p USING (run_id)
