-- The lowest-id sale of each group of identical duplicate keys.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                                            legal_reference ORDER BY unique_id) AS rn
  FROM property_sales) WHERE rn = 1
