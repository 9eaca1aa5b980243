SELECT 'kpi' AS section, unnest([1, 2, 3, 4]) AS position,
       unnest(['total_edits', 'unique_articles', 'active_languages', 'time_points']) AS label,
       unnest([total_edits, unique_articles, active_languages, time_points])::DOUBLE AS figure
FROM ${kpi_overview}
WHERE unique_articles + active_languages + time_points > 0 OR EXISTS (FROM metric_partials)
UNION ALL SELECT 'top_articles', * FROM ${top_articles}
UNION ALL SELECT 'top_servers', * FROM ${top_servers}
UNION ALL SELECT 'server_share', position, wiki_language, share_percent FROM ${server_share_top10}
UNION ALL SELECT 'minute_series', row_number() OVER (ORDER BY minute)::INT,
                 strftime(timezone('UTC', minute), '%Y-%m-%d %H:%M'), edits_per_minute
          FROM ${minute_series}
