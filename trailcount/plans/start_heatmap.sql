-- Where activities start: number, kilometres and latest start by cell of 1/64 degree and sport.
SELECT CAST(floor(lat * 64) AS INTEGER) AS cell_y,
       CAST(floor(lng * 64) AS INTEGER) AS cell_x,
       upper(rtrim(type, ' ')) AS sport,
       (floor(lat * 64) + 0.5) / 64 AS centre_lat,
       (floor(lng * 64) + 0.5) / 64 AS centre_lng,
       count(*) AS activity_count,
       sum(distance) / 1000 AS total_km,
       max(start_date) AS last_start
FROM activities
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
GROUP BY ALL
