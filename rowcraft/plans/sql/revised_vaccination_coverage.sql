-- Running vaccinations as a percentage of population over the latest revision of each
-- location-day, country rows of those revisions.
WITH latest AS (
  SELECT DISTINCT d.*
  FROM daily_metrics d
  JOIN (SELECT location, date, MAX(reported_at) AS reported_at
        FROM daily_metrics GROUP BY location, date) m
    ON d.location = m.location AND d.date = m.date AND d.reported_at = m.reported_at
), rolled AS (
  SELECT continent, location, date, population, new_vaccinations,
         CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT)
           AS rolling_people_vaccinated
  FROM latest WHERE continent IS NOT NULL
)
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100
          AS percentage_people_vaccinated
FROM rolled
