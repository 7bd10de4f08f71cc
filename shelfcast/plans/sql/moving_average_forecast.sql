SELECT store_id, item_id, date, step, sales_pred
FROM baseline_forecasts WHERE fold = -1 AND model = '28-day Moving Average'
