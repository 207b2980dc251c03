SELECT feed, msg_offset, fault AS reason, payload, count(*) AS deliveries
FROM trip_records
WHERE fault IS NOT NULL
GROUP BY ALL
