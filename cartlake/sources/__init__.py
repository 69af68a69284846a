"""Data sources and sinks: tables, topics, the catalog and SQL warehouses."""
