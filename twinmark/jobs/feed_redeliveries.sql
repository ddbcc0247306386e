SELECT seq, count(*)::BIGINT AS copies, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM product_feed GROUP BY seq HAVING count(*) >= 2
