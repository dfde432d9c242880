SELECT query_id, query_start_time, user_name, role_name, query_text,
    list_transform(direct_objects_accessed, lambda item: item.object_name) AS object_names,
    list_contains(object_names, 'telemetry_db') AS exact_match
FROM access_log JOIN query_log USING (query_id)
WHERE len(list_filter(
    direct_objects_accessed, lambda item: split_part(item.object_name, '.', 1) = 'telemetry_db'
)) > 0
