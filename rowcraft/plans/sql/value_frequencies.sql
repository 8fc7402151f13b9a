-- Each vacancy-flag value with its count of non-NULL occurrences, rarest first.
SELECT sold_as_vacant, CAST(COUNT(sold_as_vacant) AS BIGINT) AS value_count
FROM property_sales GROUP BY sold_as_vacant ORDER BY value_count
