-- The top-level keys and values of `line` if it is an object, the last of repeated keys first.
CASE WHEN is_json AND line[1] = '{' THEN {
    'keys': list_reverse(json_keys(line)),
    'items': list_reverse(json_extract(line, '$.*'))
} END
