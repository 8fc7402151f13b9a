-- Largest single cumulative death count per continent over country rows.
SELECT continent, MAX(total_deaths) AS total_death_count
FROM daily_metrics WHERE continent IS NOT NULL GROUP BY continent
ORDER BY total_death_count DESC NULLS LAST
