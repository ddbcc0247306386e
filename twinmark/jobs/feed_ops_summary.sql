-- Business wall clock: Asia/Jakarta is UTC+7 with no daylight saving.
WITH s AS (SELECT seq, any_value(arrived_at) AS arrived_at, any_value(op) AS op, any_value(id) AS id,
                  count(*) AS copies FROM product_feed GROUP BY seq)
SELECT CAST((make_timestamp(epoch_us(arrived_at)) + INTERVAL 7 HOUR) AS DATE) AS arrival_date,
       CASE WHEN op IN ('insert', 'update', 'delete') THEN op ELSE 'other' END AS op_group,
       count(*)::BIGINT AS records, count(*) FILTER (WHERE copies > 1)::BIGINT AS redelivered,
       count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids
FROM s GROUP BY 1, 2
