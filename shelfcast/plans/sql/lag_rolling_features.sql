SELECT * FROM sales_features
