-- Rows of one multi-row insert that break the cap, each checked after all earlier rows.
WITH opening AS (
  SELECT project_id, CAST(COALESCE(SUM(hours), 0) AS BIGINT) AS total
  FROM assignments WHERE project_id IS NOT NULL GROUP BY project_id
), keyed AS (
  SELECT r.*, COALESCE(o.total, 0)
           + SUM(CAST(r.hours AS BIGINT)) OVER (PARTITION BY r.project_id ORDER BY r.requested_at, r.request_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS projected_total
  FROM assignment_requests r LEFT JOIN opening o ON o.project_id = r.project_id
  WHERE r.project_id IS NOT NULL
)
SELECT request_id, requested_at, received_at, project_id, employee_id, hours,
       CAST(projected_total AS BIGINT) AS projected_total
FROM keyed WHERE hours IS NOT NULL AND projected_total > 100
UNION ALL
SELECT request_id, requested_at, received_at, project_id, employee_id, hours, CAST(hours AS BIGINT)
FROM assignment_requests WHERE project_id IS NULL AND hours > 100
