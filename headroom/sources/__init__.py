"""Data I/O: source schemas, the warehouse, the plan tracker spreadsheet, persisted tables and scratch storage."""
