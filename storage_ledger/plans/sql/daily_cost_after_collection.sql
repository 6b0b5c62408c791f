-- Daily cost over the snapshot history plus every row the logged runs appended to it.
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
),
history AS (
    SELECT observed_at, region, gcp_project, bucket_name, storage_class, total_bytes
    FROM bucket_snapshots
    UNION ALL
    SELECT observed_at, region, gcp_project, bucket_name, storage_class, total_bytes
    FROM appended
    WHERE dataset_id = 'storage_costs' AND table_id = 'bucket_snapshots'
),
skus AS (
    SELECT sku_description, geo_regions AS regions, tier_usd_amounts[1] AS usd_unit_price
    FROM pricing_export
    WHERE export_time = (SELECT max(export_time) FROM pricing_export)
      AND service_description = 'Cloud Storage'
      AND pricing_unit = 'GIBIBYTE_MONTH'
      AND contains(sku_description, 'Storage')
      AND NOT contains(sku_description, 'Operations')
      AND NOT contains(sku_description, 'Network')
      AND NOT contains(sku_description, 'Egress')
      AND NOT contains(sku_description, 'Retrieval')
      AND NOT contains(sku_description, 'Replication')
      AND NOT contains(sku_description, 'Autoclass')
), unnested AS (
    SELECT sku_description, usd_unit_price, unnest(regions) AS raw_location FROM skus
), normalized AS (
    SELECT sku_description, usd_unit_price, raw_location,
           CASE WHEN contains(sku_description, 'Multi-region')
                THEN lower(nullif(regexp_extract(sku_description, '([A-Za-z0-9_]+)[ \t\n\f\r]+Multi-region', 1), ''))
                WHEN contains(sku_description, 'Dual-region')
                THEN concat('Dual Region Not used - ', sku_description)
                ELSE raw_location END AS region_key,
           CASE WHEN contains(sku_description, 'Multi-region') THEN 'MULTI_REGIONAL'
                WHEN contains(sku_description, 'Dual-region') THEN 'DUAL_REGION_UNUSED'
                WHEN contains(sku_description, 'Nearline') THEN 'NEARLINE'
                WHEN contains(sku_description, 'Coldline') THEN 'COLDLINE'
                WHEN contains(sku_description, 'Archive') THEN 'ARCHIVE'
                WHEN contains(sku_description, 'Standard') THEN 'REGIONAL'
                ELSE 'UNKNOWN' END AS class_key
    FROM unnested
    WHERE raw_location != 'global'
), prices AS (
    SELECT region_key AS region, class_key AS storage_class,
           max(usd_unit_price) AS usd_per_gibibyte_per_month
    FROM normalized
    WHERE class_key != 'DUAL_REGION_UNUSED'
    GROUP BY region_key, class_key
)
SELECT CAST(timezone('UTC', s.observed_at) AS DATE) AS observation_date, s.gcp_project,
       max(s.total_bytes / pow(1024, 3)) AS gibibytes,
       max(s.total_bytes / pow(1024, 3) * p.usd_per_gibibyte_per_month) AS monthly_cost_usd,
       s.region, s.storage_class
FROM history AS s
LEFT JOIN prices AS p ON p.region = s.region AND p.storage_class = s.storage_class
GROUP BY observation_date, s.gcp_project, s.region, s.storage_class
ORDER BY observation_date ASC, monthly_cost_usd DESC NULLS LAST
