-- Rows of the newest price list version, over all services.
SELECT export_time, service_description, sku_id, sku_description, pricing_unit,
       geo_regions AS regions
FROM pricing_export
WHERE export_time = (SELECT max(export_time) FROM pricing_export)
