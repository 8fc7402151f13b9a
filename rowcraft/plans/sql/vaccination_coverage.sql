-- Running vaccinations as a percentage of population, country rows.
WITH rolled AS (
  SELECT continent, location, date, population, new_vaccinations,
         CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT)
           AS rolling_people_vaccinated
  FROM daily_metrics WHERE continent IS NOT NULL
)
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100
          AS percentage_people_vaccinated
FROM rolled
