WITH sightings AS (
    FROM (SELECT uid, ip_num, region FROM clean_events UNION ALL SELECT uid, ip_num, region FROM actions)
    WHERE uid != '' AND ip_num IS NOT NULL
),
homes AS (
    SELECT uid, region AS home FROM sightings WHERE region IS NOT NULL GROUP BY uid, region
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, region) = 1
),
ballots AS (
    SELECT network_start, home, count(*) AS people, count(home) AS votes
    FROM (SELECT DISTINCT uid, ip_num // 256 * 256 AS network_start FROM sightings WHERE region IS NULL)
    LEFT JOIN homes USING (uid) GROUP BY ALL
)
SELECT network_start, (sum(people) OVER network)::BIGINT AS users, (sum(votes) OVER network)::BIGINT AS voters,
    home AS province, votes, votes / nullif(voters, 0) AS share
FROM ballots WINDOW network AS (PARTITION BY network_start)
QUALIFY row_number() OVER (PARTITION BY network_start ORDER BY votes DESC, home) = 1
