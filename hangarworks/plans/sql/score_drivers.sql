-- uses: logit_terms, ingest_events
SELECT
    event_id,
    row_number() OVER (PARTITION BY event_id ORDER BY abs(t.contribution) DESC, feature)::int
        AS driver_rank,
    feature,
    printf('%.4f', t.contribution)::double AS contribution
FROM logit_terms t JOIN ingest_events USING (event_id)
WHERE NOT is_merged AND status = 'Open' AND abs(t.contribution) > 1e-9
QUALIFY driver_rank <= 4
