-- One row per country location: span, peaks, doses and peak coverage.
WITH rolled AS (
  SELECT *, SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS rolling
  FROM daily_metrics WHERE continent IS NOT NULL
)
SELECT continent, location,
       CAST(COUNT(*) AS BIGINT) AS days,
       MIN(date) AS first_date, MAX(date) AS last_date,
       MAX(total_cases) AS highest_infection_count,
       MAX(total_deaths) AS total_death_count,
       CAST(SUM(new_vaccinations) AS BIGINT) AS people_vaccinated,
       MAX(CAST(rolling AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100)
         AS max_percentage_people_vaccinated
FROM rolled GROUP BY continent, location ORDER BY location
