-- Each bucket's rows at its own latest observation time, largest first, in GiB.
WITH newest AS (
    SELECT bucket_name, max(observed_at) AS newest_at FROM bucket_snapshots GROUP BY bucket_name
)
SELECT s.bucket_name, s.storage_class, s.region, s.total_bytes / pow(1024, 3) AS total_gb,
       s.observed_at
FROM bucket_snapshots AS s
JOIN newest AS n ON s.bucket_name IS NOT DISTINCT FROM n.bucket_name
                AND s.observed_at = n.newest_at
ORDER BY s.total_bytes DESC NULLS LAST
