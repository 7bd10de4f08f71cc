SELECT daily.*, if(step IS NULL, 'history', 'holdout') AS split, step
FROM daily LEFT JOIN holdout_dates USING (date)
