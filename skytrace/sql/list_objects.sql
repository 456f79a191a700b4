-- Newest version of each object name in the landing bucket, with the version count.
SELECT object_name, arg_max(size_bytes, last_modified) AS size_bytes, max(last_modified) AS last_modified,
       arg_max(etag, last_modified) AS etag, count(*) AS versions
FROM landed_objects GROUP BY object_name
