WITH checked AS (
    SELECT *, CASE WHEN ip_start IS NULL OR ip_end IS NULL OR region IS NULL THEN 'incomplete'
                   WHEN ip_start NOT BETWEEN 0 AND 4294967295 THEN 'out_of_bounds'
                   WHEN ip_end NOT BETWEEN 0 AND 4294967295 THEN 'out_of_bounds'
                   WHEN ip_start > ip_end THEN 'reversed' END AS defect
    FROM ip_range_updates
),
usable AS (SELECT * FROM checked WHERE defect IS NULL)
SELECT a.update_id,
    CASE WHEN bool_or(a.region != b.region) THEN 'conflict' WHEN count(*) > 1 THEN 'redundant' ELSE 'ok' END AS status,
    count(*) - 1 AS overlap_cnt
FROM usable AS a JOIN usable AS b ON a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
GROUP BY a.update_id
UNION ALL
SELECT update_id, defect, NULL FROM checked WHERE defect IS NOT NULL
