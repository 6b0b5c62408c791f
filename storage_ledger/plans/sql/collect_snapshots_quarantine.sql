-- The example collection run with quarantine (project keen-quarry-prod-990001, window
-- ending 2025-03-15 10:00:00 UTC): the candidate rows that pass every snapshot rule;
-- the others go to quarantine.
WITH points AS (
    SELECT scope_project, metric_type, storage_class, series_type, resource_type, project_id,
           bucket_name, location,
           unnest(point_end_seconds) AS s, unnest(point_end_nanos) AS n,
           unnest(point_double_values) AS v, unnest(point_int64_values) AS iv
    FROM metric_series
    WHERE scope_project = 'keen-quarry-prod-990001'
      AND metric_type = 'storage.googleapis.com/storage/v2/total_bytes'
), timed AS (
    SELECT *, s * 1000000 + CAST(floor(n / 1000) AS BIGINT) AS t_us, coalesce(v, 0.0) AS total_bytes
    FROM points
), newest AS (
    SELECT timezone('UTC', make_timestamp(t_us)) AS observed_at,
           coalesce(location, 'unknown') AS region, coalesce(project_id, 'unknown') AS gcp_project,
           coalesce(bucket_name, 'unknown') AS bucket_name,
           coalesce(storage_class, 'unknown') AS storage_class, total_bytes
    FROM timed
    WHERE t_us > 1741946400000000 AND t_us <= 1742032800000000
    QUALIFY row_number() OVER (
        PARTITION BY scope_project, metric_type, storage_class, series_type, resource_type,
                     project_id, bucket_name, location
        ORDER BY t_us DESC, total_bytes DESC) = 1
), checked AS (
    SELECT *,
           observed_at IS NULL
           OR region IS NULL OR regexp_matches(region, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z')
           OR gcp_project IS NULL OR regexp_matches(gcp_project, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z')
           OR bucket_name IS NULL OR regexp_matches(bucket_name, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z')
           OR storage_class IS NULL OR regexp_matches(storage_class, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z')
           OR total_bytes < 0 AS invalid
    FROM newest
)
SELECT observed_at, region, gcp_project, bucket_name, storage_class, total_bytes
FROM checked
WHERE NOT invalid
