-- Mean size in GiB per bucket and UTC day, newest day first.
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS date, bucket_name,
       avg(total_bytes) / pow(1024, 3) AS avg_gb
FROM bucket_snapshots
GROUP BY date, bucket_name
ORDER BY date DESC NULLS LAST, avg_gb DESC NULLS LAST
