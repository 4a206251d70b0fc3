-- Stamped locations.
SELECT *, TIMESTAMP '2025-06-15 12:00:00' AS dwh_olusturma_tarihi FROM $silver_locations
