-- Street and city split from the property address, untrimmed.
SELECT *, string_split(property_address, ',')[1] AS property_split_address,
          string_split(property_address, ',')[-1] AS property_split_city
FROM property_sales
