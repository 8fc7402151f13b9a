-- The procedure's verdicts over a batch of calls (same rule as admit_under_cap).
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
), verdicts AS (
  SELECT request_id, accepted FROM walk WHERE n > 0
  UNION ALL
  SELECT request_id, COALESCE(hours <= 100, TRUE) FROM assignment_requests WHERE project_id IS NULL
), decided AS (
  SELECT q.request_id, q.requested_at, q.received_at, q.project_id, q.employee_id, q.hours, v.accepted,
         CASE WHEN NOT v.accepted
              THEN 'Error: The assignment exceeds the total allowed hours for the project.' END AS message
  FROM assignment_requests q JOIN verdicts v ON v.request_id = q.request_id
)
SELECT * FROM decided
