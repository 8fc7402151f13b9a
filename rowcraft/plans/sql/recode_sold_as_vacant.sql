-- The vacancy flag with Y/N (any case) rewritten as Yes/No.
SELECT * REPLACE (CASE WHEN upper(sold_as_vacant) = 'Y' THEN 'Yes'
                       WHEN upper(sold_as_vacant) = 'N' THEN 'No'
                       ELSE sold_as_vacant END AS sold_as_vacant)
FROM property_sales
