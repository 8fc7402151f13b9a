-- Assessed values by prices of the cleaned sales, per land use: level, spread and tilt.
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
), rated AS (
  SELECT land_use, sale_price, total_value, total_value / sale_price AS ratio
  FROM merged WHERE sale_price > 0 AND total_value > 0
), typical AS (
  SELECT land_use, median(ratio) AS median_ratio FROM rated GROUP BY land_use
)
SELECT r.land_use, count(*) AS sales, t.median_ratio,
       100 * avg(abs(r.ratio - t.median_ratio)) / t.median_ratio AS dispersion,
       avg(r.ratio) / (sum(r.total_value) / sum(r.sale_price)) AS price_differential
FROM rated r JOIN typical t ON r.land_use = t.land_use
GROUP BY r.land_use, t.median_ratio
