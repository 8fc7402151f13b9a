-- What the published coverage view returns: running vaccinations of country rows.
SELECT continent, location, date, population, new_vaccinations,
       CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT)
         AS rolling_people_vaccinated
FROM daily_metrics WHERE continent IS NOT NULL
