-- Newest version of every landed object whose name is not yet in the raw folder.
SELECT object_name, arg_max(size_bytes, last_modified) AS size_bytes, max(last_modified) AS last_modified
FROM landed_objects
WHERE object_name NOT IN (SELECT object_name FROM stage_outputs WHERE stage = 'get_data')
GROUP BY object_name
