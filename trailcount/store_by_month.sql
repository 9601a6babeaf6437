-- The store with each row's activity month: the first day of its start month.
SELECT *, CAST(date_trunc('month', start_date) AS DATE) AS activity_month FROM activities
