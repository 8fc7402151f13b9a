-- Per date: summed new cases and deaths over country rows, and their ratio.
SELECT date,
       CAST(SUM(new_cases) AS BIGINT) AS total_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) / NULLIF(CAST(SUM(new_cases) AS DOUBLE), 0) AS death_percentage
FROM daily_metrics WHERE continent IS NOT NULL GROUP BY date ORDER BY date
