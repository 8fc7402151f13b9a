-- Projects whose stored hours exceed the 100-hour cap, with the requests sequential admission rejected for them.
WITH RECURSIVE opening AS (
  SELECT project_id, CAST(COALESCE(SUM(hours), 0) AS BIGINT) AS total
  FROM assignments WHERE project_id IS NOT NULL GROUP BY project_id
), numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY project_id ORDER BY requested_at, request_id) AS n
  FROM assignment_requests WHERE project_id IS NOT NULL
), walk(project_id, n, request_id, accepted, total) AS (
  SELECT p.project_id, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), TRUE, COALESCE(o.total, 0)
  FROM (SELECT DISTINCT project_id FROM numbered) p LEFT JOIN opening o ON o.project_id = p.project_id
  UNION ALL
  SELECT r.project_id, r.n, r.request_id, COALESCE(w.total + r.hours <= 100, TRUE),
         CASE WHEN w.total + r.hours <= 100 THEN w.total + r.hours ELSE w.total END
  FROM walk w JOIN numbered r ON r.project_id = w.project_id AND r.n = w.n + 1
), rejected AS (
  SELECT r.project_id, COUNT(*) AS n, SUM(r.hours) AS hours, MIN(r.hours) AS smallest
  FROM walk w JOIN numbered r ON r.request_id = w.request_id
  WHERE w.n > 0 AND NOT w.accepted
  GROUP BY r.project_id
)
SELECT o.project_id,
       o.total AS stored_hours,
       o.total - 100 AS excess_hours,
       CAST(COALESCE(j.n, 0) AS BIGINT) AS rejected_requests,
       CAST(COALESCE(j.hours, 0) AS BIGINT) AS rejected_hours,
       CAST(o.total + j.smallest - 100 AS BIGINT) AS hours_to_admit_smallest
FROM opening o LEFT JOIN rejected j ON j.project_id = o.project_id
WHERE o.total > 100
ORDER BY excess_hours DESC, o.project_id
