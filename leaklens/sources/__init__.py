"""Table readers and writers: Parquet tables, workbook files and JSON exports."""
