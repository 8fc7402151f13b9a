-- Location-days held more than once, with row and distinct-version counts.
WITH versions AS (
  SELECT location, date, COUNT(*) AS copies
  FROM daily_metrics
  GROUP BY iso_code, continent, location, date, population, total_cases, new_cases,
           total_deaths, new_deaths, new_vaccinations, reported_at
)
SELECT location, date, CAST(SUM(copies) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS version_count
FROM versions GROUP BY location, date HAVING SUM(copies) > 1 ORDER BY location, date
