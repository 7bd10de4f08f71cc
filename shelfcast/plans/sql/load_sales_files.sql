SELECT * FROM delivered_sales
