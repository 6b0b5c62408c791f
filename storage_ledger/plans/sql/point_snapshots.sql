-- Every landed bucket-size point as a snapshot row, with its scope.
WITH points AS (
    SELECT scope_project, storage_class, project_id, bucket_name, location,
           unnest(point_end_seconds) AS s, unnest(point_end_nanos) AS n,
           unnest(point_double_values) AS v, unnest(point_int64_values) AS iv
    FROM metric_series
    WHERE metric_type = 'storage.googleapis.com/storage/v2/total_bytes'
)
SELECT scope_project,
       CASE WHEN s IS NOT NULL AND n IS NOT NULL
            THEN timezone('UTC', make_timestamp(s * 1000000 + CAST(floor(n / 1000) AS BIGINT)))
       END AS observed_at,
       coalesce(location, 'unknown') AS region, coalesce(project_id, 'unknown') AS gcp_project,
       coalesce(bucket_name, 'unknown') AS bucket_name,
       coalesce(storage_class, 'unknown') AS storage_class, coalesce(v, 0.0) AS total_bytes
FROM points
