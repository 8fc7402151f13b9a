-- Highest case total and infected share per (location, population), roll-ups included.
SELECT location, population,
       MAX(total_cases) AS highest_infection_count,
       MAX(CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0)) AS percent_population_infected
FROM daily_metrics GROUP BY location, population
ORDER BY percent_population_infected DESC NULLS LAST
