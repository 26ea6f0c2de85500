-- The JSON value `listed` as a list of texts, with null for other items.
CASE WHEN json_type(listed) = 'ARRAY'
     THEN [CASE WHEN json_type(item) = 'VARCHAR' THEN item ->> '$' END
           FOR item IN json_extract(listed, '$[*]')]
     ELSE []::VARCHAR[] END
