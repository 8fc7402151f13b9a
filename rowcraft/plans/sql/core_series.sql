-- Core case and death series of the country rows.
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM daily_metrics WHERE continent IS NOT NULL ORDER BY location, date
