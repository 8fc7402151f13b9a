-- Audit rows that took their project's hours from 100 or less to more than 100.
WITH stored AS (
  SELECT project_id, sum(hours) AS hours FROM assignments GROUP BY project_id
), logged AS (
  SELECT project_id, sum(hours) AS hours FROM assignment_audit WHERE project_id IS NOT NULL GROUP BY project_id
), starts AS (
  SELECT l.project_id, coalesce(s.hours, 0) - coalesce(l.hours, 0) AS hours
  FROM logged l LEFT JOIN stored s ON s.project_id = l.project_id
), running AS (
  SELECT a.*, CAST(s.hours + coalesce(sum(a.hours) OVER (
           PARTITION BY a.project_id ORDER BY a.assigned_at, a.audit_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS hours_after
  FROM assignment_audit a JOIN starts s ON s.project_id = a.project_id
)
SELECT audit_id, project_id, employee_id, hours, assigned_at, hours_after - hours AS hours_before, hours_after
FROM running WHERE hours IS NOT NULL AND hours_after > 100 AND hours_after - hours <= 100
