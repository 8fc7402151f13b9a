-- Highest cumulative death count per location over country rows.
SELECT location, MAX(total_deaths) AS total_death_count
FROM daily_metrics WHERE continent IS NOT NULL GROUP BY location
ORDER BY total_death_count DESC NULLS LAST
