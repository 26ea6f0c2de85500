-- The name that `line_text` of a package list gives; empty if it gives none.
SELECT if(ends_with(entry, ':'), '', regexp_replace(
           regexp_split_to_array(
               if(contains(entry, '::'), entry[strpos(entry, '::') + 2:], entry), '[ <>=!~]')[1],
           {{padding}}, '', 'g'))
FROM (
    SELECT regexp_replace(split_part(line_text, '#', 1), {{padding}}, '', 'g') AS code,
           regexp_replace(if(code[1] = '-', code[2:], code), {{padding}}, '', 'g') AS entry
)
