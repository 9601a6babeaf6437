-- Monthly report with a row for every month from 2015-06 to 2026-12, empty months included.
WITH kept AS (
  SELECT *, upper(rtrim(type)) AS t
  FROM activities
  WHERE upper(rtrim(type)) IN ('RUN', 'RIDE', 'VIRTUALRIDE')
    AND start_date >= TIMESTAMP '2015-06-01 00:00:00'
    AND start_date < TIMESTAMP '2027-01-01 00:00:00'
),
agg AS (
  SELECT strftime(start_date, '%Y-%m') AS activity_period,
         count(*) AS activity_count,
         count(*) FILTER (WHERE t = 'RUN') AS run_count,
         count(*) FILTER (WHERE t <> 'RUN') AS ride_count,
         round(coalesce(sum(distance) FILTER (WHERE t = 'RUN') / 1000, 0), 1) AS total_km_ran,
         round(coalesce(sum(distance) FILTER (WHERE t <> 'RUN') / 1000, 0), 1) AS total_km_rode,
         round(sum(moving_time) / 3600, 1) AS total_time_hours,
         round(sum(total_elevation_gain), 1) AS total_elevation_gain_meters,
         CAST(sum(athlete_count) AS BIGINT) AS total_people_exercised_with,
         CAST(sum(athlete_count) // count(athlete_count) AS BIGINT) AS avg_people_exercised_with,
         CAST(sum(kudos_count) // count(kudos_count) AS BIGINT) AS avg_kudos,
         round(coalesce(stddev_samp(kudos_count), 0), 1) AS std_kudos
  FROM kept
  GROUP BY 1
),
calendar AS (
  SELECT strftime(m, '%Y-%m') AS activity_period
  FROM range(TIMESTAMP '2015-06-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) AS r(m)
)
SELECT c.activity_period,
       coalesce(a.activity_count, 0) AS activity_count,
       coalesce(a.run_count, 0) AS run_count,
       coalesce(a.ride_count, 0) AS ride_count,
       coalesce(a.total_km_ran, 0.0) AS total_km_ran,
       coalesce(a.total_km_rode, 0.0) AS total_km_rode,
       a.total_time_hours,
       a.total_elevation_gain_meters,
       a.total_people_exercised_with,
       a.avg_people_exercised_with,
       a.avg_kudos,
       coalesce(a.std_kudos, 0.0) AS std_kudos,
       'Monthly' AS period_type
FROM calendar c LEFT JOIN agg a USING (activity_period)
