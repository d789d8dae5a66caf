WITH orders AS (
    SELECT dt, province, arrival_ts < TIMESTAMPTZ '2024-05-03 00:00:00+00' AS stays,
        (SELECT arg_max(u.region, update_id) FROM ip_range_updates AS u
         WHERE u.region IS NOT NULL AND ip_num BETWEEN ip_start AND ip_end AND ip_start >= 0 AND ip_end <= 4294967295
        ) AS corrected
    FROM raw_orders
)
SELECT dt, province, count(*) FILTER (stage = 1) AS cnt_before, count(*) FILTER (stage = 2) AS cnt_rewound,
    count(*) FILTER (stage = 3) AS cnt_after
FROM (SELECT 1 AS stage, dt, province FROM orders
      UNION ALL SELECT 2, dt, province FROM orders WHERE stays
      UNION ALL SELECT 3, dt, if(stays, province, coalesce(corrected, province)) FROM orders)
GROUP BY ALL
