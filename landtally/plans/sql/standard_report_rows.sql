$report_standard
