-- Coverage computed from the typed staging of every row, roll-ups included.
WITH staged AS (
  SELECT continent, location, CAST(date AS TIMESTAMP) AS date,
         CAST(population AS DECIMAL(10, 0)) AS population,
         CAST(new_vaccinations AS DECIMAL(10, 0)) AS new_vaccinations,
         CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS DECIMAL(10, 0))
           AS rolling_people_vaccinated
  FROM daily_metrics
)
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100
          AS percentage_people_vaccinated
FROM staged
