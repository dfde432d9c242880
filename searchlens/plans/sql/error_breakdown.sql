SELECT service_name, status_code, count(*) AS occurrences
FROM recent
WHERE status_code <> 200
GROUP BY service_name, status_code
