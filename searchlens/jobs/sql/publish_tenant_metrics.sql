WITH tenants AS ({{tenant_metrics}})
SELECT 'obs_admin' AS viewer_role, * FROM tenants
UNION ALL
SELECT tenant_identifier, * FROM tenants WHERE tenant_identifier <> 'obs_admin'
