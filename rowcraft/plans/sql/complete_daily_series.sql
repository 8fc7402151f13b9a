-- Country locations day by day without gaps, with carried totals and weekly sums.
WITH latest AS (
  SELECT * FROM daily_metrics
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
), country AS (
  SELECT * FROM latest WHERE continent IS NOT NULL
), days AS (
  SELECT location, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM country GROUP BY location
), filled AS (
  SELECT d.location, d.date, c.location IS NOT NULL AS reported,
         last_value(c.continent IGNORE NULLS) OVER so_far AS continent,
         last_value(c.population IGNORE NULLS) OVER so_far AS population,
         last_value(c.total_cases IGNORE NULLS) OVER so_far AS total_cases,
         last_value(c.total_deaths IGNORE NULLS) OVER so_far AS total_deaths,
         CAST(sum(c.new_cases) OVER week AS BIGINT) AS week_cases,
         CAST(sum(c.new_deaths) OVER week AS BIGINT) AS week_deaths,
         CAST(sum(c.new_vaccinations) OVER week AS BIGINT) AS week_vaccinations
  FROM days d LEFT JOIN country c ON c.location = d.location AND c.date = d.date
  WINDOW so_far AS (PARTITION BY d.location ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         week AS (PARTITION BY d.location ORDER BY d.date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT *, CAST(week_cases AS DOUBLE) / nullif(population, 0) * 100000 AS weekly_incidence FROM filled
