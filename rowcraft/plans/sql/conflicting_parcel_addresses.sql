-- Parcels whose sales disagree on the address, with the fill's donor address.
SELECT parcel_id, CAST(COUNT(*) AS BIGINT) AS sale_rows,
       CAST(COUNT(DISTINCT property_address) AS BIGINT) AS distinct_addresses,
       arg_min(property_address, CASE WHEN property_address IS NOT NULL THEN unique_id END) AS donor_address
FROM property_sales WHERE parcel_id IS NOT NULL
GROUP BY parcel_id HAVING COUNT(DISTINCT property_address) >= 2
ORDER BY distinct_addresses DESC, parcel_id
