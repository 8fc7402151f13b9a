-- The daily feed without exact repeats.
SELECT DISTINCT * FROM daily_metrics
