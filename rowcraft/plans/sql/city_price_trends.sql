-- Median price of the cleaned sales per city and year, with its ratio to the year before.
WITH donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM property_sales WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL
  GROUP BY parcel_id
), filled AS (
  SELECT s.* REPLACE (COALESCE(s.property_address, d.donor) AS property_address)
  FROM property_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id
), merged AS (
  SELECT * FROM filled
  QUALIFY row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                                          legal_reference ORDER BY unique_id) = 1
), placed AS (
  SELECT upper(trim(string_split(property_address, ',')[-1], ' ')) AS city,
         year(try_strptime(sale_date, '%B %d, %Y')) AS sale_year, sale_price
  FROM merged
  WHERE sale_price > 0 AND contains(property_address, ',')
    AND regexp_full_match(sale_date,
      '(?i)(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{1,2}, [0-9]{4}')
), yearly AS (
  SELECT city, CAST(sale_year AS INTEGER) AS sale_year, count(*) AS sales, median(sale_price) AS median_price
  FROM placed WHERE city <> '' AND sale_year IS NOT NULL GROUP BY city, sale_year
)
SELECT y.*, y.median_price / b.median_price AS yearly_ratio
FROM yearly y LEFT JOIN yearly b ON b.city = y.city AND b.sale_year = y.sale_year - 1
