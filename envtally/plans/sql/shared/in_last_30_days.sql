event_time BETWEEN TIMESTAMPTZ '2025-05-31 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 00:00:00+00'
