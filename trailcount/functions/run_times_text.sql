-- Run times of the history as text in whole seconds.
SELECT run_id, strftime(updated_datetime, '%Y-%m-%d %H:%M:%S') AS text FROM load_history
