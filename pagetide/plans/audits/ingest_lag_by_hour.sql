-- Exact lag percentiles per hour of arrival.
SELECT date_trunc('hour', msg_time) AS arrival_hour, count(*) AS record_count,
       list(lag_ms ORDER BY lag_ms)[(50 * count(*) + 99) // 100] AS p50_lag_ms,
       list(lag_ms ORDER BY lag_ms)[(95 * count(*) + 99) // 100] AS p95_lag_ms,
       max(lag_ms) AS max_lag_ms,
       count(*) FILTER (lag_ms > 3600000) AS late_records, count(*) FILTER (lag_ms < 0) AS early_records
FROM (SELECT msg_time, epoch_us(msg_time) // 1000 - epoch_ms(created_at) AS lag_ms FROM typed_records)
WHERE lag_ms IS NOT NULL
GROUP BY arrival_hour
