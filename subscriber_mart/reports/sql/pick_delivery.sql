-- Each folder's last file and its offers.csv.
WITH files AS (
    SELECT uri, regexp_replace(uri, '[^/]*$', '') AS folder, max(delivered_at) AS delivered_at
    FROM delivery_lines
    GROUP BY uri
),
folders AS (
    SELECT folder, count(*) AS file_count, max(uri) AS last_uri FROM files GROUP BY folder
)
SELECT
    folders.*,
    last_file.delivered_at AS last_delivered_at,
    named.uri AS named_uri,
    named.delivered_at AS named_delivered_at
FROM folders
JOIN files last_file ON last_file.uri = last_uri
LEFT JOIN files named ON named.uri = folders.folder || 'offers.csv'
