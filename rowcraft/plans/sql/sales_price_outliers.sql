-- Sales priced outside Tukey's fences (Q1 - 1.5 IQR, Q3 + 1.5 IQR) of their land use,
-- the quartiles being the prices at rank ceil(p * n) of the land use's non-NULL prices.
WITH priced AS (
  SELECT * FROM property_sales WHERE sale_price IS NOT NULL
), ranked AS (
  SELECT land_use, sale_price,
         ROW_NUMBER() OVER (PARTITION BY land_use ORDER BY sale_price) AS rn,
         COUNT(*) OVER (PARTITION BY land_use) AS n
  FROM priced
), quartiles AS (
  SELECT land_use,
         MAX(CASE WHEN rn = GREATEST(CEIL(0.25 * n), 1) THEN sale_price END) AS q1,
         MAX(CASE WHEN rn = GREATEST(CEIL(0.5 * n), 1) THEN sale_price END) AS q2,
         MAX(CASE WHEN rn = GREATEST(CEIL(0.75 * n), 1) THEN sale_price END) AS q3
  FROM ranked GROUP BY land_use
), fences AS (
  SELECT land_use, q2 AS median_price,
         q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
  FROM quartiles
)
SELECT p.unique_id, p.parcel_id, p.land_use, p.sale_price, f.median_price,
       CAST(f.low_fence AS DOUBLE) AS low_fence, CAST(f.high_fence AS DOUBLE) AS high_fence,
       CASE WHEN p.sale_price < f.low_fence THEN 'low' ELSE 'high' END AS direction
FROM priced p JOIN fences f ON f.land_use IS NOT DISTINCT FROM p.land_use
WHERE p.sale_price < f.low_fence OR p.sale_price > f.high_fence
ORDER BY p.land_use, p.unique_id
