WITH layers AS (
    SELECT ip_start, ip_end, region, update_id FROM ip_range_updates
    WHERE region IS NOT NULL AND 0 <= ip_start AND ip_start <= ip_end AND ip_end <= 4294967295
    UNION ALL SELECT ip_start, ip_end, region, NULL FROM ip_ranges
),
segments AS (
    SELECT low, lead(low) OVER (ORDER BY low) - 1 AS high
    FROM (SELECT ip_start AS low FROM layers UNION SELECT ip_end + 1 FROM layers)
),
painted AS (
    SELECT low, high, region FROM segments JOIN layers ON low >= ip_start AND low <= ip_end
    QUALIFY row_number() OVER (PARTITION BY low ORDER BY update_id DESC NULLS LAST) = 1
)
SELECT min(low) AS ip_start, max(high) AS ip_end, region
FROM (SELECT *, high - sum(high - low + 1) OVER (PARTITION BY region ORDER BY low) AS island FROM painted)
GROUP BY region, island
