-- Cumulative cases as a fraction of population, per country row.
SELECT location, date, total_cases, population,
       CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) AS percent_population_infected
FROM daily_metrics WHERE continent IS NOT NULL ORDER BY location, date
