"""Reading the back-office tables: declared schemas, change-feed lines, uploads, JDBC range reads."""
