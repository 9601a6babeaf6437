-- The run history after appending a run at 2027-01-01 06:00:00.750, kept to whole seconds.
SELECT run_id, updated_datetime FROM load_history
UNION ALL
SELECT CAST(coalesce(max(run_id), 0) + 1 AS INTEGER), TIMESTAMP '2027-01-01 06:00:00' FROM load_history
