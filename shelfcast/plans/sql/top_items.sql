SELECT *, row_number() OVER (PARTITION BY dept_id ORDER BY units DESC, item_id)::INT AS rank
FROM (SELECT dept_id, item_id, coalesce(sum(sales), 0)::BIGINT AS units FROM wide_days GROUP BY ALL)
WHERE dept_id IS NOT NULL QUALIFY rank <= 150
