-- Stored rows dated 2025-07-01 to 2025-07-10, repeats kept.
SELECT * FROM ads_spend_raw WHERE date BETWEEN DATE '2025-07-01' AND DATE '2025-07-10'
