-- The full clean: parse, fill, split, recode, deduplicate, drop source columns.
WITH donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM property_sales WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL
  GROUP BY parcel_id
), filled AS (
  SELECT s.* REPLACE (COALESCE(s.property_address, d.donor) AS property_address)
  FROM property_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                                            legal_reference ORDER BY unique_id) AS rn
  FROM filled
)
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference,
       CASE WHEN upper(sold_as_vacant) = 'Y' THEN 'Yes' WHEN upper(sold_as_vacant) = 'N' THEN 'No'
            ELSE sold_as_vacant END AS sold_as_vacant,
       owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms,
       full_bath, half_bath,
       CASE WHEN regexp_full_match(sale_date,
              '(?i)(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(sale_date, '%B %d, %Y') AS DATE) END AS sale_date_converted,
       string_split(property_address, ',')[1] AS property_split_address,
       string_split(property_address, ',')[-1] AS property_split_city,
       string_split(owner_address, ',')[1] AS owner_split_address,
       string_split(owner_address, ',')[least(2, len(string_split(owner_address, ',')))] AS owner_split_city,
       string_split(owner_address, ',')[-1] AS owner_split_state
FROM ranked WHERE rn = 1
