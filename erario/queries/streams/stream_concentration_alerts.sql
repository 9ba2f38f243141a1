-- uses: dominant_suppliers
SELECT * FROM dominant_suppliers
