SELECT to_timestamp(event_timestamp // 60 * 60) AS minute, count(*) AS edits,
       count(*) FILTER (epoch_us(kafka_timestamp) > (event_timestamp + 60) * 1000000) AS late_edits
FROM ${silver_table} WHERE event_timestamp BETWEEN 1 AND 4102444800 GROUP BY ALL
