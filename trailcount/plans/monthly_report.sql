-- Monthly report: runs, rides and virtual rides per calendar month from 2015-06 to 2027-01.
WITH kept AS (
  SELECT *, upper(rtrim(type)) AS t
  FROM activities
  WHERE upper(rtrim(type)) IN ('RUN', 'RIDE', 'VIRTUALRIDE')
    AND start_date >= TIMESTAMP '2015-06-01 00:00:00'
    AND start_date < TIMESTAMP '2027-02-01 00:00:00'
)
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
       round(coalesce(stddev_samp(kudos_count), 0), 1) AS std_kudos,
       'Monthly' AS period_type
FROM kept
GROUP BY 1
