SELECT * FROM winning_reports
