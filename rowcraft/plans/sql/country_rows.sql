-- All columns of the country rows, ordered by location and date.
SELECT * FROM daily_metrics WHERE continent IS NOT NULL ORDER BY location, date
