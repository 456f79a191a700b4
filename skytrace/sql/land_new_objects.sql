-- The newest version of every object that the raw folder lacks, with the checksum of its bytes.
SELECT object_name, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM object_contents
WHERE object_name NOT IN (SELECT object_name FROM stage_outputs WHERE stage = 'get_data')
QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY last_modified DESC) = 1
