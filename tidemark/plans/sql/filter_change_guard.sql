-- uses: planned_feeds
SELECT *, bool_or(conflict) OVER (PARTITION BY account_id) AS account_refused
FROM (
    SELECT account_id, resource, canonical_filters, sha256(canonical_filters) AS new_hash,
        prior_hash AS stored_hash,
        coalesce(incremental AND prior_sound AND prior_hash <> new_hash, false) AS conflict
    FROM planned_feeds
)
