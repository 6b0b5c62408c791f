-- Every landed point, one row each, with its series fields.
WITH points AS (
    SELECT scope_project, metric_type, storage_class, project_id, bucket_name, location, fetched_at,
           unnest(point_end_seconds) AS s, unnest(point_end_nanos) AS n,
           unnest(point_double_values) AS v, unnest(point_int64_values) AS iv
    FROM metric_series
)
SELECT scope_project, metric_type, project_id AS gcp_project, bucket_name, location AS region,
       storage_class,
       CASE WHEN s IS NOT NULL AND n IS NOT NULL
            THEN timezone('UTC', make_timestamp(s * 1000000 + CAST(floor(n / 1000) AS BIGINT)))
       END AS point_time,
       v AS double_value, fetched_at
FROM points
