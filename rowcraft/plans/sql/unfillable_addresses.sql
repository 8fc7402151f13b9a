-- Sales still without an address after the fill, with the reason.
SELECT unique_id, parcel_id,
       CASE WHEN parcel_id IS NULL THEN 'no parcel' ELSE 'no donor' END AS reason
FROM property_sales s
WHERE property_address IS NULL
  AND NOT EXISTS (SELECT 1 FROM property_sales o
                  WHERE o.parcel_id = s.parcel_id AND o.property_address IS NOT NULL)
