-- Runs, retries, manual starts and rows written per project and UTC day of start.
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
), runs AS (
    SELECT run_id, scope_project, dataset_id, table_id,
           (epoch_us(started_at) // 1000000) * 1000000 AS hi
    FROM collection_runs
    WHERE NOT (scope_project IS NULL OR regexp_matches(scope_project, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z'))
), candidates AS (
    SELECT r.run_id, r.dataset_id, r.table_id,
           timezone('UTC', make_timestamp(p.t_us)) AS observed_at,
           coalesce(p.location, 'unknown') AS region, coalesce(p.project_id, 'unknown') AS gcp_project,
           coalesce(p.bucket_name, 'unknown') AS bucket_name,
           coalesce(p.storage_class, 'unknown') AS storage_class, p.total_bytes
    FROM runs AS r
    JOIN timed AS p ON p.scope_project = r.scope_project
                   AND p.t_us > r.hi - 86400000000 AND p.t_us <= r.hi
    QUALIFY row_number() OVER (
        PARTITION BY r.run_id, p.scope_project, p.metric_type, p.storage_class, p.series_type,
                     p.resource_type, p.project_id, p.bucket_name, p.location
        ORDER BY p.t_us DESC, p.total_bytes DESC) = 1
), checked AS (
    SELECT *,
           (region IS NULL OR regexp_matches(region, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z')) OR (gcp_project IS NULL OR regexp_matches(gcp_project, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z'))
           OR (bucket_name IS NULL OR regexp_matches(bucket_name, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z')) OR (storage_class IS NULL OR regexp_matches(storage_class, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z'))
           OR total_bytes < 0 AS invalid
    FROM candidates
), per_run AS (
    SELECT run_id, count(*) AS retrieved, count(*) FILTER (WHERE invalid) AS bad
    FROM checked GROUP BY run_id
), appended AS (
    SELECT c.run_id, c.dataset_id, c.table_id, c.observed_at, c.region, c.gcp_project,
           c.bucket_name, c.storage_class, c.total_bytes
    FROM checked AS c JOIN per_run AS k ON k.run_id = c.run_id
    WHERE k.bad = 0
), counts AS (
SELECT c.run_id,
       CASE WHEN (c.scope_project IS NULL OR regexp_matches(c.scope_project, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z')) THEN NULL ELSE coalesce(k.retrieved, 0) END
           AS rows_retrieved,
       CASE WHEN (c.scope_project IS NULL OR regexp_matches(c.scope_project, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z')) OR coalesce(k.bad, 0) > 0 THEN 0
            ELSE coalesce(k.retrieved, 0) END AS rows_written
FROM collection_runs AS c
LEFT JOIN per_run AS k ON k.run_id = c.run_id
)
SELECT r.scope_project, CAST(timezone('UTC', r.started_at) AS DATE) AS run_date,
       count(*) AS runs,
       count(*) FILTER (WHERE r.task_attempt > 0) AS retries,
       count(*) FILTER (WHERE r.trigger = 'manual') AS manual_runs,
       count(*) FILTER (WHERE k.rows_written > 0) AS writing_runs,
       CAST(coalesce(sum(k.rows_written), 0) AS BIGINT) AS rows_written
FROM collection_runs AS r
LEFT JOIN counts AS k ON k.run_id = r.run_id
GROUP BY r.scope_project, run_date
ORDER BY r.scope_project ASC NULLS LAST, run_date ASC NULLS LAST
