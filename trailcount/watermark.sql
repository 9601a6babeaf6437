-- The load watermark: the latest run time in the history, wherever it sits.
SELECT max(updated_datetime) AS watermark FROM load_history
