-- Business wall clock: Asia/Jakarta is UTC+7 with no daylight saving.
SELECT seq, id, created_at, CAST((make_timestamp(epoch_us(arrived_at)) + INTERVAL 7 HOUR) AS DATE) AS arrival_date,
       (CAST((make_timestamp(epoch_us(arrived_at)) + INTERVAL 7 HOUR) AS DATE) - CAST(created_at AS DATE))::INTEGER AS lag_days
FROM (SELECT DISTINCT * FROM product_feed)
WHERE op = 'insert' AND id IS NOT NULL AND created_at IS NOT NULL
  AND CAST((make_timestamp(epoch_us(arrived_at)) + INTERVAL 7 HOUR) AS DATE) > CAST(created_at AS DATE)
