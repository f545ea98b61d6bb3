"""Writers: files, catalog tables, JDBC and versioned state tables."""
