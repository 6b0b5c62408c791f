-- What is known of each series and window at its end (02:00 UTC), then at every later fetch that changes it.
WITH points AS (
    SELECT scope_project, storage_class, series_type, resource_type, project_id, bucket_name, location,
           epoch_us(fetched_at) AS fetched_us,
           unnest(point_end_seconds) AS s, unnest(point_end_nanos) AS n,
           unnest(point_double_values) AS v, unnest(point_int64_values) AS iv
    FROM metric_series
    WHERE metric_type = 'storage.googleapis.com/storage/v2/total_bytes'
), timed AS (
    SELECT *, s * 1000000 + CAST(floor(n / 1000) AS BIGINT) AS t_us
    FROM points
    WHERE s IS NOT NULL AND n IS NOT NULL
), windowed AS (
    SELECT *, ((t_us - 7200000000 - 1) // 86400000000 + 1) * 86400000000 + 7200000000 AS end_us
    FROM timed
), instants AS (
    SELECT scope_project, storage_class, series_type, resource_type, project_id, bucket_name, location, end_us,
           greatest(end_us, fetched_us) AS known_us, max({'t': t_us, 'v': coalesce(v, 0.0)}) AS brought
    FROM windowed
    WHERE end_us < (SELECT epoch_us(max(fetched_at)) FROM metric_series)
    GROUP BY ALL
), known AS (
    SELECT *, max(brought) OVER (
        PARTITION BY scope_project, storage_class, series_type, resource_type, project_id, bucket_name, location, end_us
        ORDER BY known_us) AS point
    FROM instants
), versions AS (
    SELECT *
    FROM known
    QUALIFY row_number() OVER (
        PARTITION BY scope_project, storage_class, series_type, resource_type, project_id, bucket_name, location, end_us,
                     point
        ORDER BY known_us) = 1
)
SELECT timezone('UTC', make_timestamp(end_us)) AS window_end,
       CAST(row_number() OVER (
           PARTITION BY scope_project, storage_class, series_type, resource_type, project_id, bucket_name, location, end_us
           ORDER BY known_us) AS INTEGER) AS version,
       timezone('UTC', make_timestamp(known_us)) AS known_at,
       scope_project, storage_class, series_type, resource_type, project_id, bucket_name, location,
       timezone('UTC', make_timestamp(point.t)) AS observed_at, point.v AS total_bytes
FROM versions
