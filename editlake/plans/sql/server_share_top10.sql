SELECT *, 100 * total_edits::DOUBLE / nullif(sum(total_edits) OVER (), 0) AS share_percent
FROM ${top_servers} WHERE position <= 10
