WITH RECURSIVE edits AS (
    SELECT *, row_number() OVER (PARTITION BY service_name, sla_metric ORDER BY edited_at, edit_id)
        AS step
    FROM (SELECT DISTINCT * FROM sla_edits WHERE edit_kind IN ('SET', 'DELETE'))
),
-- Applies the edits one at a time to the list of each key's targets.
states AS (
    SELECT service_name, sla_metric, 0::BIGINT AS step, NULL::TIMESTAMP AS edited_at,
        coalesce((
            SELECT list(struct_pack(threshold_value, severity, created_at, updated_at))
            FROM slas
            WHERE slas.service_name = edits.service_name AND slas.sla_metric = edits.sla_metric
        ), []) AS targets
    FROM edits
    WHERE edits.step = 1
    UNION ALL
    SELECT edits.service_name, edits.sla_metric, edits.step, edits.edited_at,
        CASE WHEN edit_kind = 'DELETE' THEN [] ELSE list_transform(
            if(len(targets) = 0, [edits.edited_at],
                list_transform(targets, lambda t: t.created_at)),
            lambda created: struct_pack(
                threshold_value, severity, created_at := created, updated_at := edits.edited_at
            )
        ) END
    FROM states
    JOIN edits ON edits.service_name = states.service_name AND edits.sla_metric = states.sla_metric
        AND edits.step = states.step + 1
)
FROM slas ANTI JOIN edits USING (service_name, sla_metric)
UNION ALL
SELECT service_name, sla_metric, unnest(targets, recursive := true)
FROM (FROM states QUALIFY step = max(step) OVER (PARTITION BY service_name, sla_metric))
