WITH pages AS (
    SELECT *, split_part(split_part(page_location[strpos(page_location, '://') + 3:], '?', 1), '#', 1) AS address
    FROM flagged WHERE regexp_matches(page_location, '^[Hh][Tt][Tt][Pp][Ss]?://')
)
SELECT translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       if(contains(address, '/'), address[strpos(address, '/'):], '/') AS path,
       count(*) AS records, count(*) FILTER (bad) AS bad_records,
       count(DISTINCT session_id) FILTER (bad) AS bad_sessions
FROM pages GROUP BY ALL
