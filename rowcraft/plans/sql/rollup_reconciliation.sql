-- The feed's continent and world rows beside the sums of their country rows.
WITH latest AS (
  SELECT * FROM daily_metrics
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
), country AS (
  SELECT * FROM latest WHERE continent IS NOT NULL
), summed AS (
  SELECT continent AS location, date, sum(new_cases) AS cases, sum(new_deaths) AS deaths, sum(new_vaccinations) AS vaccinations
  FROM country WHERE continent <> 'World' GROUP BY continent, date
  UNION ALL
  SELECT 'World', date, sum(new_cases), sum(new_deaths), sum(new_vaccinations) FROM country GROUP BY date
)
SELECT r.location, r.date, r.new_cases, CAST(s.cases AS BIGINT) AS country_cases,
       r.new_deaths, CAST(s.deaths AS BIGINT) AS country_deaths,
       r.new_vaccinations, CAST(s.vaccinations AS BIGINT) AS country_vaccinations,
       r.new_cases IS NOT DISTINCT FROM s.cases AND r.new_deaths IS NOT DISTINCT FROM s.deaths
         AND r.new_vaccinations IS NOT DISTINCT FROM s.vaccinations AS matches
FROM latest r LEFT JOIN summed s ON s.location = r.location AND s.date = r.date
WHERE r.continent IS NULL AND (r.location = 'World' OR r.location IN (SELECT continent FROM country))
