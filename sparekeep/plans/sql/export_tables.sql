WITH sizes AS (
    SELECT 'raw_parts' AS table_name, * FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM raw_parts)
    UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_sales', * FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM raw_sales)
    UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'deliveries', * FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM deliveries)
    UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stock_counts', * FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM stock_counts)
    UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'service_orders', * FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM service_orders)
    UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, count(sizes.table_name) AS row_count,
       count(*) FILTER (size > 0) AS filled_count,
       CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(size), 0)::BIGINT END AS text_chars
FROM information_schema.columns LEFT JOIN sizes USING (table_name, column_name)
WHERE table_name IN ('raw_parts', 'raw_sales', 'deliveries', 'stock_counts', 'service_orders')
GROUP BY table_name, column_name, data_type
