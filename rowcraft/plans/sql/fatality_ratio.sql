-- Deaths as a fraction of cases for country rows whose location matches the pattern.
SELECT location, date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) / NULLIF(CAST(total_cases AS DOUBLE), 0) AS death_percentage
FROM daily_metrics
WHERE continent IS NOT NULL AND location ILIKE '%rgentina%'
ORDER BY location, date
