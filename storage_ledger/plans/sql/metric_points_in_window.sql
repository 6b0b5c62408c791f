-- The example project's bucket-size points in the 24 hours ending 2025-03-15 10:00:00 UTC.
WITH points AS (
    SELECT storage_class, project_id, bucket_name, location, fetched_at,
           unnest(point_end_seconds) AS s, unnest(point_end_nanos) AS n,
           unnest(point_double_values) AS v, unnest(point_int64_values) AS iv
    FROM metric_series
    WHERE scope_project = 'brisk-badger-000001'
      AND metric_type = 'storage.googleapis.com/storage/v2/total_bytes'
), timed AS (
    SELECT *, s * 1000000 + CAST(floor(n / 1000) AS BIGINT) AS t_us FROM points
)
SELECT timezone('UTC', make_timestamp(t_us)) AS observed_at,
       coalesce(location, 'unknown') AS region, coalesce(project_id, 'unknown') AS gcp_project,
       coalesce(bucket_name, 'unknown') AS bucket_name,
       coalesce(storage_class, 'unknown') AS storage_class, coalesce(v, 0.0) AS total_bytes,
       fetched_at
FROM timed
WHERE t_us > 1741946400000000 AND t_us <= 1742032800000000
