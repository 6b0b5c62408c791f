-- Snapshot rows with observed_at rendered as UTC text with microseconds.
SELECT strftime(timezone('UTC', observed_at), '%Y-%m-%d %H:%M:%S.%f') AS observed_at,
       region, gcp_project, bucket_name, storage_class, total_bytes
FROM bucket_snapshots
