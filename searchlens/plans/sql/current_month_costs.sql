SELECT * EXCLUDE (is_current_month) FROM ({{cost_by_service}}) WHERE is_current_month
