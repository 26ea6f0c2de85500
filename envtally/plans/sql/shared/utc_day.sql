-- The UTC date of `raw_timestamp`, or null unless it is valid ISO 8601.
SELECT CASE WHEN year(local_day) >= 1 AND year(instant) BETWEEN 1 AND 9999 THEN instant::DATE END
FROM (
    SELECT regexp_extract(
               regexp_replace(raw_timestamp, {{padding}}, '', 'g'),
               '^(\d{4}-\d\d-\d\d|\d{8})(?:[T ]'
               || '(\d\d|\d\d:?\d\d|(?:\d\d:\d\d:\d\d|\d{6})(?:[.,]\d+)?)'
               || '(?:Z|([+-])(\d\d|\d\d:?\d\d))?)?$',
               ['date', 'time', 'sign', 'zone']) AS part,
           try_strptime(replace(part['date'], '-', ''), '%Y%m%d') AS local_day,
           rpad(replace(part['time'], ':', ''), 6, '0') AS clock,
           rpad(replace(part['zone'], ':', ''), 4, '0') AS shift,
           local_day + to_minutes(
               clock[1:2]::INT * 60 + clock[3:4]::INT
               - if(part['sign'] = '-', -1, 1) * (shift[1:2]::INT * 60 + shift[3:4]::INT)
           ) AS instant
)
WHERE clock[1:2] < '24' AND clock[3:4] < '60' AND clock[5:6] < '60'
  AND shift[1:2] < '24' AND shift[3:4] < '60'
