SELECT check_name, event_date,
       row_number() OVER (stratum ORDER BY sha256(check_name || ':' || id)) AS sample_rank,
       id, count(*) OVER stratum AS stratum_violations, stratum_violations / least(stratum_violations, 5) AS weight
FROM offences
WINDOW stratum AS (PARTITION BY check_name, event_date)
QUALIFY sample_rank <= 5
