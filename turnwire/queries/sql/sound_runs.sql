-- The runs that do not fail.
SELECT r.*, r.started_at::DATE AS run_date
FROM signal_runs r JOIN validate_runs v USING (run_id)
WHERE v.status = 'ok'
