SELECT feed,
    count(outcome) AS rows_read,
    count(*) FILTER (outcome = 'skipped') AS rows_skipped,
    count(*) FILTER (outcome = 'rejected') AS rows_rejected,
    count(*) FILTER (outcome = 'accepted') AS rows_published,
    rows_published AS messages_in_topic
FROM (VALUES ('fhv'), ('green')) AS feeds(feed)
LEFT JOIN checked_rows USING (feed)
GROUP BY feed
