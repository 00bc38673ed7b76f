SELECT channel AS source_medium, count(*) AS records, count(*) FILTER (bad) AS bad_records,
       bad_records / records AS bad_share, bad_records / nullif(sum(bad_records) OVER (), 0) AS share_of_all_bad
FROM flagged GROUP BY channel
