"""Store setup and ingestion of landed data. Loads are first-write-wins per key."""
