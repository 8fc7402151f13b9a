-- Street, city and state split from the owner address, untrimmed.
SELECT *, string_split(owner_address, ',')[1] AS owner_split_address,
          string_split(owner_address, ',')[least(2, len(string_split(owner_address, ',')))] AS owner_split_city,
          string_split(owner_address, ',')[-1] AS owner_split_state
FROM property_sales
