SELECT report_id, copies,
       CASE WHEN store_id IS NULL OR item_id IS NULL OR date IS NULL THEN 'missing_key'
            WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
            WHEN date NOT IN (SELECT date FROM retail_calendar) THEN 'unknown_date'
            WHEN sales IS NULL THEN 'missing_sales'
            WHEN report_id IN (SELECT report_id FROM winning_reports) THEN 'accepted'
            ELSE 'superseded' END AS status
FROM (SELECT *, count(*) AS copies FROM sales_reports GROUP BY ALL)
