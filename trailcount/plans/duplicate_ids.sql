-- Activity ids held by more than one stored row, with how many distinct versions they have.
WITH versions AS (
  SELECT *, count(*) AS n FROM activities GROUP BY ALL
)
SELECT activity_id,
       CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_versions,
       count(*) = 1 AS exact_repeat
FROM versions
GROUP BY activity_id
HAVING sum(n) > 1
