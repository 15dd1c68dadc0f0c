-- uses: maintenance_insights
-- reading certificate_catalog_refresh as decode_certificates
SELECT * FROM maintenance_insights
