-- Each response's list of bindings; null if it has none.
SELECT file_name, if(json_type(found) = 'ARRAY', json_extract(found, '$[*]'), NULL) AS bindings
FROM (SELECT file_name, json_extract(if(json_valid(body), body, '{}'), '$.results.bindings') AS found
      FROM entity_responses)
