-- Sales whose text date does not parse.
SELECT unique_id, parcel_id, sale_date
FROM property_sales
WHERE (CASE WHEN regexp_full_match(sale_date,
              '(?i)(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(sale_date, '%B %d, %Y') AS DATE) END) IS NULL
