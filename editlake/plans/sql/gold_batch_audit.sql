SELECT batch_id,
       sum(if(table_name = 'gold_articles', edits * copies, 0))::BIGINT AS article_edits,
       sum(if(table_name = 'gold_metrics', edits * copies, 0))::BIGINT AS metric_edits,
       sum(if(table_name = 'gold_servers', edits * copies, 0))::BIGINT AS server_edits,
       sum(if(table_name = 'gold_minutes', edits * copies, 0))::BIGINT AS minute_edits,
       sum(copies - 1)::BIGINT AS repeated_rows,
       repeated_rows = 0 AND article_edits = metric_edits AND article_edits = minute_edits
           AND server_edits <= article_edits AS consistent
FROM ${gold_row_copies} GROUP BY batch_id
