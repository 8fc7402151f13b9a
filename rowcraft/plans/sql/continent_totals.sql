-- Per continent: sums, ratio, largest single death total and distinct locations.
SELECT continent,
       CAST(SUM(new_cases) AS BIGINT) AS total_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) / NULLIF(CAST(SUM(new_cases) AS DOUBLE), 0) AS death_percentage,
       MAX(total_deaths) AS total_death_count,
       CAST(COUNT(DISTINCT location) AS BIGINT) AS locations
FROM daily_metrics WHERE continent IS NOT NULL GROUP BY continent
ORDER BY total_death_count DESC NULLS LAST
