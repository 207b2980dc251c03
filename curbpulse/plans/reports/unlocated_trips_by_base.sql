SELECT valid_dispatching_base_num AS base_code,
    count(*) AS row_count,
    count(*) FILTER (outcome = 'skipped') AS unlocated_count,
    unlocated_count / row_count AS unlocated_rate,
    unlocated_count / nullif(sum(unlocated_count) OVER (), 0) AS share_of_unlocated
FROM checked_rows
WHERE feed = 'fhv'
GROUP BY base_code
