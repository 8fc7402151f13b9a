-- Per project: ledger rows matched to audit rows as a multiset on (project, employee, hours).
WITH ledger_copies AS (
  SELECT project_id, employee_id, hours, COUNT(*) AS n FROM assignments GROUP BY ALL
), audit_copies AS (
  SELECT project_id, employee_id, hours, COUNT(*) AS n FROM assignment_audit GROUP BY ALL
), combos AS (
  SELECT COALESCE(l.project_id, a.project_id) AS project_id,
         COALESCE(l.hours, a.hours) AS hours,
         COALESCE(l.n, 0) AS ln, COALESCE(a.n, 0) AS an
  FROM ledger_copies l FULL OUTER JOIN audit_copies a
    ON l.project_id IS NOT DISTINCT FROM a.project_id
   AND l.employee_id IS NOT DISTINCT FROM a.employee_id
   AND l.hours IS NOT DISTINCT FROM a.hours
)
SELECT project_id,
       CAST(SUM(ln) AS BIGINT) AS ledger_rows,
       CAST(SUM(an) AS BIGINT) AS audit_rows,
       CAST(SUM(least(ln, an)) AS BIGINT) AS matched_rows,
       CAST(SUM(ln) - SUM(least(ln, an)) AS BIGINT) AS unaudited_rows,
       CAST(SUM(an) - SUM(least(ln, an)) AS BIGINT) AS orphan_audit_rows,
       CAST(COALESCE(SUM(hours * ln), 0) AS BIGINT) AS ledger_hours,
       CAST(COALESCE(SUM(hours * an), 0) AS BIGINT) AS audit_hours
FROM combos GROUP BY project_id ORDER BY project_id
