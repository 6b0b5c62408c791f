-- Day-over-day change of each bucket's average size in GiB.
WITH growth AS (
    SELECT CAST(timezone('UTC', observed_at) AS DATE) AS date, bucket_name,
           avg(total_bytes) / pow(1024, 3) AS avg_gb
    FROM bucket_snapshots
    GROUP BY date, bucket_name
)
SELECT date, bucket_name, avg_gb,
       lag(date) OVER (PARTITION BY bucket_name ORDER BY date) AS previous_date,
       lag(avg_gb) OVER (PARTITION BY bucket_name ORDER BY date) AS previous_avg_gb,
       avg_gb - lag(avg_gb) OVER (PARTITION BY bucket_name ORDER BY date) AS change_gb
FROM growth
WHERE date IS NOT NULL
ORDER BY date DESC, bucket_name ASC NULLS LAST
