-- uses: ingest_events, broken_rules
WITH totals AS (
    SELECT (SELECT count(*) FROM broken_rules) AS bad, (SELECT count(*) FROM ingest_events) AS good
)
SELECT 'summary' AS section, 'quarantined_rows' AS item, bad::double AS figure FROM totals
UNION ALL SELECT 'summary', 'loaded_events', good FROM totals
UNION ALL SELECT 'summary', 'reject_rate', bad / greatest(bad + good, 1) FROM totals
UNION ALL SELECT 'rule', rule_broken, count(*) FROM broken_rules GROUP BY rule_broken
UNION ALL
SELECT
    'completeness',
    unnest(['priority_code', 'technician_id', 'notes', 'closed_at']),
    unnest([count(priority_code), count(technician_id), count(notes), count(closed_at)])
        / nullif(count(*), 0)
FROM ingest_events
