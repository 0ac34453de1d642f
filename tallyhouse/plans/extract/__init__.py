"""Jobs that turn landed dumps, workbook sheets and CSV files into raw tables."""
