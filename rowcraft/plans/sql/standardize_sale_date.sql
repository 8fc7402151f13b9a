-- Every sale with its text date parsed (full month name, 1-2 digit day, 4-digit year).
SELECT *,
       CASE WHEN regexp_full_match(sale_date,
              '(?i)(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(sale_date, '%B %d, %Y') AS DATE) END AS sale_date_converted
FROM property_sales
