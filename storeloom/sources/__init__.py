"""Reading feeds and store tables, and writing CSV, report and JDBC outputs."""
