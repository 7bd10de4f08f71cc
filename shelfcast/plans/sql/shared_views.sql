-- Named subqueries that the definitions share. Each definition follows this WITH clause.
WITH
daily AS (SELECT DISTINCT store_id, item_id, date, sales FROM daily_sales),
weekly_prices AS (SELECT DISTINCT * FROM sell_prices),
issued AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(sales_pred) THEN sales_pred END AS sales_pred)
    FROM issued_forecasts
),
calendar AS (SELECT *, event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL AS is_event FROM retail_calendar),

-- The holdout is fold -1; folds 0 to 2 walk back from it.
horizon_dates AS (
    SELECT date, fold, min(date) OVER (PARTITION BY fold) AS cutoff,
           row_number() OVER (PARTITION BY fold ORDER BY date)::INT AS step
    FROM (
        SELECT date, ((row_number() OVER (ORDER BY date DESC) - 1) // 28 - 1)::INT AS fold
        FROM (SELECT DISTINCT date FROM daily_sales)
    )
    WHERE fold <= 2
),
holdout_dates AS (SELECT date, step FROM horizon_dates WHERE fold = -1),
history AS (SELECT * FROM daily WHERE date < (SELECT min(date) FROM holdout_dates)),
-- Each fold's history, with back = 1 on a series' last row.
fold_history AS (
    SELECT fold, daily.*, count(*) OVER series AS n_rows, row_number() OVER (series ORDER BY date DESC) AS back
    FROM daily JOIN (SELECT DISTINCT fold, cutoff FROM horizon_dates) ON date < cutoff
    WINDOW series AS (PARTITION BY fold, store_id, item_id)
),
full_recent_history AS (
    SELECT fold, store_id, item_id, list(sales::DOUBLE ORDER BY date) AS recent
    FROM fold_history WHERE back <= 28 GROUP BY ALL HAVING count(sales) = 28
),
baseline_forecasts AS (
    SELECT model, fold, store_id, item_id, h.date, step, sales::DOUBLE AS sales_pred
    FROM (
        SELECT *, 'Naive (t-7)' AS model, least(n_rows, 7) AS period FROM fold_history
        UNION ALL
        SELECT *, 'Seasonal Naive (t-364)', if(n_rows >= 364, 364, least(n_rows, 28)) FROM fold_history
    ) JOIN horizon_dates h USING (fold)
    WHERE back = period - (step - 1) % period
    UNION ALL
    SELECT '28-day Moving Average', fold, store_id, item_id, h.date, step, avg(sales)
    FROM fold_history JOIN horizon_dates h USING (fold) WHERE back <= 28 GROUP BY ALL
),
baseline_pairs AS (
    SELECT *, sales - sales_pred AS error
    FROM baseline_forecasts JOIN daily USING (store_id, item_id, date) WHERE error IS NOT NULL
),
baseline_models(model, preference) AS (
    VALUES ('28-day Moving Average', 1), ('Naive (t-7)', 2), ('Seasonal Naive (t-364)', 3)
),

profiles AS (
    SELECT *, if(cv < median(cv) OVER (), 'stable', 'volatile') AS segment
    FROM (
        SELECT store_id, item_id, count(*) AS n_days, count(*) FILTER (sales = 0) AS zero_days,
               zero_days / n_days AS zero_share, avg(sales) AS mean, stddev_samp(sales) AS std,
               std / nullif(mean, 0) AS cv
        FROM daily GROUP BY store_id, item_id
    )
),

panel AS (
    SELECT *, coalesce(sell_price <> lag(sell_price) OVER by_date, false) AS price_change_flag
    FROM (
        SELECT daily.*, c.* EXCLUDE (date, d, snap_ca, snap_tx, snap_nv, is_event),
               CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'NV' THEN snap_nv END AS snap,
               coalesce(c.is_event, false) AS is_event,
               coalesce(last_value(p.sell_price IGNORE NULLS) OVER (series ORDER BY date),
                        last_value(p.sell_price IGNORE NULLS) OVER (series ORDER BY date DESC)) AS sell_price
        FROM daily LEFT JOIN calendar c USING (date) LEFT JOIN stores USING (store_id)
        LEFT JOIN (FROM weekly_prices WHERE NOT isnan(sell_price)) p USING (store_id, item_id, wm_yr_wk)
        WINDOW series AS (PARTITION BY store_id, item_id)
    )
    WINDOW by_date AS (PARTITION BY store_id, item_id ORDER BY date)
),
price_changes AS (
    SELECT store_id, item_id, date, if(new_price > old_price, 'price up', 'price down') AS direction,
           old_price, new_price, mean_before, mean_after, mean_after - mean_before AS delta
    FROM (
        SELECT *, lag(sell_price) OVER w AS old_price, sell_price AS new_price,
               avg(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_before,
               avg(sales) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS mean_after,
               count(*) OVER (w ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING) AS n_around
        FROM panel WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date)
    )
    WHERE price_change_flag AND n_around = 14
),
sales_features AS (
    SELECT *, lag(sales, 7) OVER w::DOUBLE AS lag_7, lag(sales, 14) OVER w::DOUBLE AS lag_14,
           lag(sales, 28) OVER w::DOUBLE AS lag_28,
           CASE WHEN count(sales) OVER w7 = 7 THEN avg(sales) OVER w7 END AS roll_mean_7,
           CASE WHEN count(sales) OVER w7 = 7 THEN stddev_samp(sales) OVER w7 END AS roll_std_7,
           CASE WHEN count(sales) OVER w28 = 28 THEN avg(sales) OVER w28 END AS roll_mean_28,
           CASE WHEN count(sales) OVER w28 = 28 THEN stddev_samp(sales) OVER w28 END AS roll_std_28
    FROM daily
    WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date),
           w7 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w28 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
store_codes AS (
    SELECT store_id, (row_number() OVER (ORDER BY store_id) - 1)::INT AS store_enc FROM history GROUP BY store_id
),
item_codes AS (
    SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1)::INT AS item_enc FROM history GROUP BY item_id
),

wide_days AS (
    SELECT dept_id, store_id, item_id, date, sales
    FROM (SELECT DISTINCT * FROM sales_wide) UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_')))
    JOIN retail_calendar USING (d) WHERE date >= DATE '2013-01-01'
),

matches AS (SELECT *, sales - sales_pred AS error FROM issued JOIN daily USING (store_id, item_id, date)),
pairs AS (SELECT * FROM matches WHERE error IS NOT NULL),
paired_weeks AS (
    SELECT model, cutoff, store_id, item_id, (date - cutoff) // 7 AS week,
           sum(abs(error)) AS daily_error, sum(abs(sales)) AS daily_sales,
           sum(error) AS week_error, sum(sales) AS week_sales
    FROM pairs WHERE date >= cutoff GROUP BY ALL HAVING count(*) = 7
),
latest_runs AS (SELECT model, max(cutoff) AS cutoff FROM issued GROUP BY model),
stock AS (
    SELECT model, cutoff, store_id, item_id, segment, stddev_samp(error) AS sigma_error,
           1.65 * sigma_error * sqrt(7) AS safety_stock_95, 2.33 * sigma_error * sqrt(7) AS safety_stock_99
    FROM pairs JOIN profiles USING (store_id, item_id) GROUP BY model, cutoff, store_id, item_id, segment
),

winning_reports AS (
    SELECT store_id, item_id, date, sales, report_id, received_at
    FROM sales_reports SEMI JOIN stores USING (store_id) SEMI JOIN retail_calendar USING (date)
    WHERE item_id IS NOT NULL AND sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, date ORDER BY received_at DESC, report_id DESC) = 1
),
merged_sales AS (
    SELECT store_id, item_id, date, coalesce(r.sales, d.sales) AS sales, report_id,
           CASE WHEN report_id IS NULL THEN 'kept' WHEN d.date IS NULL THEN 'inserted'
                WHEN d.sales IS DISTINCT FROM r.sales THEN 'updated' ELSE 'kept' END AS change
    FROM daily d FULL JOIN winning_reports r USING (store_id, item_id, date)
),

split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
        [if(starts_with(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)
         FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM csv_lines
),
data_lines AS (
    SELECT l.*, h.fields AS names, coalesce(len(l.fields) = len(h.fields), false) AS well_shaped,
           nullif(l.fields[list_position(h.fields, 'store_id')], '') AS store_id,
           nullif(l.fields[list_position(h.fields, 'item_id')], '') AS item_id
    FROM split_lines l LEFT JOIN (FROM split_lines WHERE line_no = 1) h USING (file_id)
    WHERE l.line_no > 1 AND l.line_text <> '' AND l.line_text IS DISTINCT FROM h.line_text
),
price_lines AS (
    SELECT file_id, line_no, status,
           if(status = 'ok', store_id, NULL) AS store_id, if(status = 'ok', item_id, NULL) AS item_id,
           if(status = 'ok', try_cast(week AS BIGINT), NULL) AS wm_yr_wk,
           if(status = 'ok', try_cast(price AS DOUBLE), NULL) AS sell_price
    FROM (
        SELECT *, nullif(fields[list_position(names, 'wm_yr_wk')], '') AS week,
               nullif(fields[list_position(names, 'sell_price')], '') AS price,
               CASE WHEN NOT well_shaped THEN 'bad_shape'
                    WHEN store_id IS NULL OR item_id IS NULL OR week IS NULL THEN 'missing_key'
                    WHEN NOT regexp_full_match(week, '[0-9]+') OR try_cast(week AS BIGINT) IS NULL
                         OR NOT regexp_full_match(price, '[0-9]+([.][0-9]+)?') THEN 'bad_number'
                    ELSE 'ok' END AS status
        FROM data_lines WHERE kind = 'prices'
    )
),
merged_prices AS (
    SELECT store_id, item_id, wm_yr_wk, coalesce(u.sell_price, p.sell_price) AS sell_price, file_id
    FROM weekly_prices p FULL JOIN (
        FROM price_lines WHERE sell_price IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY store_id, item_id, wm_yr_wk ORDER BY file_id DESC, line_no DESC) = 1
    ) u USING (store_id, item_id, wm_yr_wk)
),
delivered_sales AS (
    SELECT file_id, line_no, store_id, item_id, dept_id, date, try_cast(cell AS BIGINT) AS sales
    FROM (
        FROM (
            SELECT file_id, line_no, store_id, item_id, nullif(fields[list_position(names, 'dept_id')], '') AS dept_id,
                   unnest(names) AS d, unnest(fields) AS cell, generate_subscripts(names, 1) AS place
            FROM data_lines WHERE kind = 'sales' AND well_shaped AND store_id IS NOT NULL AND item_id IS NOT NULL
        )
        WHERE starts_with(d, 'd_') QUALIFY place = min(place) OVER (PARTITION BY file_id, line_no, d)
    ) LEFT JOIN retail_calendar USING (d)
    QUALIFY date IS NOT NULL AND bool_and(
        cell = '' OR (regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL)
    ) OVER (PARTITION BY file_id, line_no)
)
