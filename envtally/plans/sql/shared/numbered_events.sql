SELECT *, row_number() OVER () AS event_no, {{utc_day}} AS day FROM flat_events
