"""Table sources and sinks: plain folders, warehouses, databases and web services."""
