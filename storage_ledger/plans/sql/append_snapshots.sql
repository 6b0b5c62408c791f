-- The snapshot history appended to an empty table and read back, with its UTC day.
SELECT observed_at, region, gcp_project, bucket_name, storage_class, total_bytes,
       CAST(timezone('UTC', observed_at) AS DATE) AS observation_date
FROM bucket_snapshots
