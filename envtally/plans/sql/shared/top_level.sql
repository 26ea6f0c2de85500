split_part(regexp_replace(mention, {{padding}}, '', 'g'), '.', 1)
