SELECT env_name, len(lags) AS session_rows, len([n FOR n IN lags IF n > 1]) AS late_rows,
       lags[(len(lags) + 1) // 2] AS median_lag, lags[(95 * len(lags) + 99) // 100] AS p95_lag,
       lags[-1] AS max_lag
FROM (
    SELECT env_name, list_sort(list(make_timestamp(epoch_us(inserted_at))::DATE - day)) AS lags
    FROM {{sessions}}
    GROUP BY ALL
)
