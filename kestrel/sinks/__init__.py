"""Writers for files, Hadoop formats, catalog tables, JDBC and message topics."""
