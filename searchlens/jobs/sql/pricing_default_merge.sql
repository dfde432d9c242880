FROM pricing
UNION ALL
SELECT 'SEARCH', 0.001, DATE '2024-01-01', NULL
WHERE NOT EXISTS (FROM pricing WHERE service_type = 'SEARCH' AND effective_from = DATE '2024-01-01')
