SELECT customer_id, cost, conversion_rate, revenue,
       CASE WHEN cost IS NULL OR cost = 0 OR conversion_rate IS NULL OR revenue IS NULL THEN NULL WHEN isfinite((revenue - cost) * conversion_rate / cost) THEN (revenue - cost) * conversion_rate / cost END AS lifetime_value
FROM acquisitions
