-- Daily size and monthly cost of the largest snapshot per project, region and storage class.
WITH skus AS (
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
FROM bucket_snapshots AS s
LEFT JOIN prices AS p ON p.region = s.region AND p.storage_class = s.storage_class
GROUP BY observation_date, s.gcp_project, s.region, s.storage_class
ORDER BY observation_date ASC, monthly_cost_usd DESC NULLS LAST
