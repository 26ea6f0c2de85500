SELECT midnight AS time, env_name, count(DISTINCT fingerprint) AS sessions
FROM {{sessions}}
WHERE day BETWEEN DATE '2025-05-31' AND DATE '2025-06-30' AND env_name = 'meridian'
GROUP BY ALL
ORDER BY time
