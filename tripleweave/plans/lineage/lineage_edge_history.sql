-- uses: lineage_links
SELECT s, p, o, count(DISTINCT record_id) AS records, count(DISTINCT event_time::DATE) AS active_days,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM lineage_links
GROUP BY ALL
