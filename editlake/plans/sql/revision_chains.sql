WITH RECURSIVE revisions AS MATERIALIZED (
    SELECT server_name, revision_after AS revision,
           max(revision_before) FILTER (revision_before < revision_after) AS parent
    FROM silver_history WHERE server_name IS NOT NULL AND revision_after IS NOT NULL GROUP BY ALL
), walk AS (
    SELECT server_name, revision, revision AS root_revision, 0::BIGINT AS depth
    FROM revisions child
    WHERE NOT EXISTS (FROM revisions WHERE server_name = child.server_name AND revision = child.parent)
    UNION ALL
    SELECT child.server_name, child.revision, root_revision, depth + 1
    FROM walk JOIN revisions child ON child.server_name = walk.server_name AND child.parent = walk.revision
)
SELECT *, count(*) OVER (PARTITION BY server_name, root_revision) AS chain_size FROM walk
