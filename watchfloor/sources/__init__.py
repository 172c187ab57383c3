"""Feed readers and storage for tables and intermediate results."""
