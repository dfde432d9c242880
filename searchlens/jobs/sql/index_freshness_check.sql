FROM ({{freshness_status}})
