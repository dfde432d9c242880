FROM ({{sla_compliance}}) WHERE sla_status = 'BREACHED'
