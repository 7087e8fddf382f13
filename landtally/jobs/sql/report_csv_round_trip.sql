SELECT * FROM published_reports
