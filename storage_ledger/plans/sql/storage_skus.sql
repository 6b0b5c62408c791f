-- Monthly storage SKUs of the newest price list with their first-tier price.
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
