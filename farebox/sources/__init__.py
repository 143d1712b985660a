"""Table schemas, readers and the on-disk trip store."""
