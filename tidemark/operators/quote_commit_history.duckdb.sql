-- One line per commit version of the quote log with row counts by change type.
SELECT _commit_version, max(_commit_timestamp) AS _commit_timestamp,
       count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_preimage') AS preimages,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS postimages,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
       count(*) AS rows
FROM quote_changes
GROUP BY _commit_version
ORDER BY _commit_timestamp DESC, _commit_version DESC
