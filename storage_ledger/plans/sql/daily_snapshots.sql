-- Each series' newest point in every daily window (E - 1 day, E], E at 02:00 UTC.
WITH points AS (
    SELECT scope_project, metric_type, storage_class, series_type, resource_type, project_id,
           bucket_name, location,
           unnest(point_end_seconds) AS s, unnest(point_end_nanos) AS n,
           unnest(point_double_values) AS v, unnest(point_int64_values) AS iv
    FROM metric_series
    WHERE metric_type = 'storage.googleapis.com/storage/v2/total_bytes'
), timed AS (
    SELECT *, s * 1000000 + CAST(floor(n / 1000) AS BIGINT) AS t_us, coalesce(v, 0.0) AS total_bytes
    FROM points
    WHERE s IS NOT NULL AND n IS NOT NULL
), windowed AS (
    SELECT *, ((t_us - 7200000000 - 1) // 86400000000 + 1) * 86400000000 + 7200000000 AS end_us
    FROM timed
), daily AS (
    SELECT end_us, timezone('UTC', make_timestamp(end_us)) AS window_end, scope_project,
           timezone('UTC', make_timestamp(t_us)) AS observed_at,
           coalesce(location, 'unknown') AS region, coalesce(project_id, 'unknown') AS gcp_project,
           coalesce(bucket_name, 'unknown') AS bucket_name,
           coalesce(storage_class, 'unknown') AS storage_class, total_bytes
    FROM windowed
    QUALIFY row_number() OVER (
        PARTITION BY end_us, scope_project, metric_type, storage_class, series_type,
                     resource_type, project_id, bucket_name, location
        ORDER BY t_us DESC, total_bytes DESC) = 1
)
SELECT window_end, scope_project, observed_at, region, gcp_project, bucket_name, storage_class,
       total_bytes
FROM daily
