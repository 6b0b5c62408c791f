-- Landed bucket-size points that break any snapshot rule, with every broken rule in order.
WITH points AS (
    SELECT scope_project, storage_class, project_id, bucket_name, location,
           unnest(point_end_seconds) AS s, unnest(point_end_nanos) AS n,
           unnest(point_double_values) AS v, unnest(point_int64_values) AS iv
    FROM metric_series
    WHERE metric_type = 'storage.googleapis.com/storage/v2/total_bytes'
), rows AS (
    SELECT scope_project,
           CASE WHEN s IS NOT NULL AND n IS NOT NULL
                THEN timezone('UTC', make_timestamp(s * 1000000 + CAST(floor(n / 1000) AS BIGINT)))
           END AS observed_at,
           coalesce(location, 'unknown') AS region, coalesce(project_id, 'unknown') AS gcp_project,
           coalesce(bucket_name, 'unknown') AS bucket_name,
           coalesce(storage_class, 'unknown') AS storage_class, coalesce(v, 0.0) AS total_bytes
    FROM points
), listed AS (
    SELECT *,
           nullif(concat_ws('; ',
               CASE WHEN observed_at IS NULL THEN 'observedAt cannot be null' END,
               CASE WHEN region IS NULL OR regexp_matches(region, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z') THEN 'region cannot be null or empty' END,
               CASE WHEN gcp_project IS NULL OR regexp_matches(gcp_project, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z') THEN 'gcpProjectId cannot be null or empty' END,
               CASE WHEN bucket_name IS NULL OR regexp_matches(bucket_name, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z') THEN 'bucketName cannot be null or empty' END,
               CASE WHEN storage_class IS NULL OR regexp_matches(storage_class, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z') THEN 'storageClass cannot be null or empty' END,
               CASE WHEN total_bytes < 0 THEN 'totalBytes cannot be negative' END), '') AS errors
    FROM rows
)
SELECT * FROM listed WHERE errors IS NOT NULL
