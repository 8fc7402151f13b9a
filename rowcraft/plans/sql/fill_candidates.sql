-- Each address-less sale paired with every other sale of its parcel.
SELECT a.unique_id AS a_unique_id, a.parcel_id AS a_parcel_id, a.property_address AS a_property_address,
       b.unique_id AS b_unique_id, b.parcel_id AS b_parcel_id, b.property_address AS b_property_address,
       COALESCE(a.property_address, b.property_address) AS proposed_address
FROM property_sales a JOIN property_sales b
  ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
