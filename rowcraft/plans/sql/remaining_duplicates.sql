-- Rows a dedup pass would delete, with their position in their group.
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                                                 legal_reference ORDER BY unique_id) AS BIGINT) AS row_num
  FROM property_sales) WHERE row_num >= 2
