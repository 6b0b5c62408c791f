-- Per logged run with a set project: its candidate rows, how many of them come
-- from points whose earliest landing was fetched after the run started, and
-- the longest such delay in seconds.
WITH points AS (
    SELECT scope_project, metric_type, storage_class, series_type, resource_type, project_id,
           bucket_name, location, fetched_at,
           unnest(point_end_seconds) AS s, unnest(point_end_nanos) AS n,
           unnest(point_double_values) AS v, unnest(point_int64_values) AS iv
    FROM metric_series
    WHERE metric_type = 'storage.googleapis.com/storage/v2/total_bytes'
), timed AS (
    SELECT *, s * 1000000 + CAST(floor(n / 1000) AS BIGINT) AS t_us, coalesce(v, 0.0) AS total_bytes
    FROM points
    WHERE s IS NOT NULL AND n IS NOT NULL
), per_time AS (
    SELECT scope_project, metric_type, storage_class, series_type, resource_type, project_id,
           bucket_name, location, t_us, min(fetched_at) AS first_fetched_at
    FROM timed
    GROUP BY ALL
), runs AS (
    SELECT run_id, scope_project, started_at, (epoch_us(started_at) // 1000000) * 1000000 AS hi
    FROM collection_runs
    WHERE NOT (scope_project IS NULL OR regexp_matches(scope_project, '\A[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}-\x{2029}\x{205F}\x{3000}]*\z'))
), candidates AS (
    SELECT r.run_id, r.started_at, p.first_fetched_at
    FROM runs AS r
    JOIN per_time AS p ON p.scope_project = r.scope_project
                      AND p.t_us > r.hi - 86400000000 AND p.t_us <= r.hi
    QUALIFY row_number() OVER (
        PARTITION BY r.run_id, p.scope_project, p.metric_type, p.storage_class, p.series_type,
                     p.resource_type, p.project_id, p.bucket_name, p.location
        ORDER BY p.t_us DESC) = 1
), per_run AS (
    SELECT run_id, count(*) AS retrieved,
           count(*) FILTER (WHERE first_fetched_at > started_at) AS late,
           max(CASE WHEN first_fetched_at > started_at
                    THEN (epoch_us(first_fetched_at) - epoch_us(started_at)) / 1000000 END) AS delay
    FROM candidates
    GROUP BY run_id
)
SELECT r.run_id, coalesce(k.retrieved, 0) AS rows_retrieved, coalesce(k.late, 0) AS rows_landed_late,
       k.delay AS max_landing_delay_seconds
FROM runs AS r
LEFT JOIN per_run AS k ON k.run_id = r.run_id
