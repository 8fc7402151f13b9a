-- The most recently published version of each location-day.
SELECT DISTINCT d.*
FROM daily_metrics d
JOIN (SELECT location, date, MAX(reported_at) AS reported_at
      FROM daily_metrics GROUP BY location, date) m
  ON d.location = m.location AND d.date = m.date AND d.reported_at = m.reported_at
