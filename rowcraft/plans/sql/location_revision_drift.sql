-- Per location: days reported, days whose latest version differs in any count from the
-- first-published one, their share, and the largest change in new cases and new deaths.
WITH versions AS (
  SELECT DISTINCT location, date, reported_at, population, total_cases, new_cases, total_deaths,
         new_deaths, new_vaccinations
  FROM daily_metrics
), span AS (
  SELECT location, date, MIN(reported_at) AS first_at, MAX(reported_at) AS last_at
  FROM daily_metrics GROUP BY location, date
), pairs AS (
  SELECT s.location, s.date,
         f.new_cases AS f_cases, l.new_cases AS l_cases, f.new_deaths AS f_deaths, l.new_deaths AS l_deaths,
         (f.population IS DISTINCT FROM l.population OR f.total_cases IS DISTINCT FROM l.total_cases
          OR f.new_cases IS DISTINCT FROM l.new_cases OR f.total_deaths IS DISTINCT FROM l.total_deaths
          OR f.new_deaths IS DISTINCT FROM l.new_deaths
          OR f.new_vaccinations IS DISTINCT FROM l.new_vaccinations) AS revised
  FROM span s
  JOIN versions f ON f.location = s.location AND f.date = s.date AND f.reported_at = s.first_at
  JOIN versions l ON l.location = s.location AND l.date = s.date AND l.reported_at = s.last_at
)
SELECT location,
       CAST(COUNT(*) AS BIGINT) AS days,
       CAST(COUNT(*) FILTER (WHERE revised) AS BIGINT) AS revised_days,
       CAST(COUNT(*) FILTER (WHERE revised) AS DOUBLE) / COUNT(*) AS revised_share,
       MAX(CASE WHEN revised THEN ABS(l_cases - f_cases) END) AS max_new_cases_change,
       MAX(CASE WHEN revised THEN ABS(l_deaths - f_deaths) END) AS max_new_deaths_change
FROM pairs
GROUP BY location
ORDER BY revised_days DESC, location
