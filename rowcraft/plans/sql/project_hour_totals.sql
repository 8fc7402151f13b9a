-- Stored hours per project and the room left under the cap.
SELECT project_id, CAST(COALESCE(SUM(hours), 0) AS BIGINT) AS stored_hours,
       CAST(100 - COALESCE(SUM(hours), 0) AS BIGINT) AS remaining_hours,
       COALESCE(SUM(hours), 0) > 100 AS over_cap
FROM assignments WHERE project_id IS NOT NULL GROUP BY project_id
