-- Missing addresses filled from the lowest-id sale of the same parcel that has one.
WITH donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM property_sales WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL
  GROUP BY parcel_id
)
SELECT s.unique_id, s.parcel_id, s.land_use, COALESCE(s.property_address, d.donor) AS property_address,
       s.sale_date, s.sale_price, s.legal_reference, s.sold_as_vacant, s.owner_name, s.owner_address,
       s.acreage, s.tax_district, s.land_value, s.building_value, s.total_value, s.year_built,
       s.bedrooms, s.full_bath, s.half_bath
FROM property_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id
