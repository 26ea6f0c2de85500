-- Whether `line` is exactly one JSON value. DuckDB by itself allows trailing commas and NaN.
json_valid(line) AND NOT regexp_matches(
    regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
