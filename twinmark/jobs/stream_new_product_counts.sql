-- Business wall clock: Asia/Jakarta is UTC+7 with no daylight saving.
SELECT CAST((make_timestamp(epoch_us(arrived_at)) + INTERVAL 7 HOUR) AS DATE) AS arrival_date, count(*)::BIGINT AS inserts,
       count(*) FILTER (WHERE CAST(created_at AS DATE) < CAST((make_timestamp(epoch_us(arrived_at)) + INTERVAL 7 HOUR) AS DATE))::BIGINT AS late
FROM (SELECT DISTINCT * FROM product_feed)
WHERE op = 'insert' AND id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1
