-- Snapshot rows at the single latest observation time, largest first, in GiB.
SELECT bucket_name, storage_class, region, total_bytes / pow(1024, 3) AS total_gb, observed_at
FROM bucket_snapshots
WHERE observed_at = (SELECT max(observed_at) FROM bucket_snapshots)
ORDER BY total_bytes DESC NULLS LAST
