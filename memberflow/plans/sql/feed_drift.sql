WITH counted AS (
    SELECT *, n / sum(n) OVER (PARTITION BY arrival_dt, field) AS share
    FROM (SELECT arrival_dt, field, coalesce(value, '') AS value, count(*) AS n
          FROM (SELECT arrival_dt, unnest(['event_key', 'os', 'channel', 'net_config', 'version', 'province']) AS field,
                    unnest([event_key, os, channel, net_config, version, province]) AS value
                FROM (FROM clean_events UNION ALL BY NAME FROM actions))
          GROUP BY ALL)
),
daily AS (FROM counted WHERE arrival_dt IS NOT NULL),
baseline AS (
    SELECT days.arrival_dt, field, value, share AS old_share
    FROM counted, (SELECT DISTINCT arrival_dt FROM daily) AS days WHERE counted.arrival_dt IS NULL
)
SELECT arrival_dt, field, sum(n)::BIGINT AS events, count(*) FILTER (old_share IS NULL) AS new_values,
    coalesce(sum(n) FILTER (old_share IS NULL), 0)::BIGINT AS new_events, count(*) FILTER (n IS NULL) AS missing_values,
    if(count(old_share) > 0, sum(abs(coalesce(share, 0) - coalesce(old_share, 0))) / 2, NULL) AS distance
FROM daily FULL JOIN baseline USING (arrival_dt, field, value) GROUP BY arrival_dt, field
