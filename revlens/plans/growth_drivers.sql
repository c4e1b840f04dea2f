WITH sums AS (
  SELECT product, date_trunc('month', txn_date)::DATE AS m, sum(revenue) AS revenue, sum(quantity) AS units
  FROM transactions
  WHERE product IS NOT NULL AND txn_date IS NOT NULL AND NOT isnan(revenue) AND NOT isnan(quantity)
  GROUP BY 1, 2
), bounds AS (
  SELECT min(m) AS first, max(m) AS last FROM sums
), keys AS (
  SELECT product, m FROM sums UNION SELECT product, (m + INTERVAL 1 MONTH)::DATE FROM sums
), paired AS (
  SELECT k.product, last_day(k.m) AS month,
         coalesce(c.revenue, 0.0) AS revenue, coalesce(p.revenue, 0.0) AS previous_revenue,
         coalesce(c.units, 0.0) AS units, coalesce(p.units, 0.0) AS previous_units
  FROM keys k
  LEFT JOIN sums c ON c.product = k.product AND c.m = k.m
  LEFT JOIN sums p ON p.product = k.product AND p.m = k.m - INTERVAL 1 MONTH
  WHERE k.m > (SELECT first FROM bounds) AND k.m <= (SELECT last FROM bounds)
), effects AS (
  SELECT *,
         CASE WHEN units > 0 AND previous_units > 0 THEN (units - previous_units) * previous_revenue / previous_units
              ELSE revenue - previous_revenue END AS volume,
         CASE WHEN units > 0 AND previous_units > 0 THEN (revenue / units - previous_revenue / previous_units) * units
              ELSE 0.0 END AS price
  FROM paired
)
SELECT product, month, revenue, previous_revenue, units, previous_units,
       CASE WHEN abs(volume) < 0.00001 THEN 0.0 ELSE volume END AS volume_effect,
       CASE WHEN abs(price) < 0.00001 THEN 0.0 ELSE price END AS price_effect
FROM effects
