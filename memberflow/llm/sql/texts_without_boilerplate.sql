WITH pages AS (
    SELECT row_number() OVER () AS page, doc_id, source, string_split(coalesce(text, ''), chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM pages)
), boilerplate AS (
    SELECT source, bare, true AS dropped FROM lines WHERE bare <> ''
    GROUP BY source, bare, site_pages
    HAVING count(DISTINCT page) >= 5 AND count(DISTINCT page) / site_pages > 0.05
)
SELECT doc_id, source, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (dropped IS NULL), '') AS text,
       count(*) AS n_lines, count(dropped) AS n_lines_dropped
FROM lines LEFT JOIN boilerplate USING (source, bare)
GROUP BY page, doc_id, source
