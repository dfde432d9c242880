FROM ({{health_checks}})
