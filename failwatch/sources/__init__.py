"""Readers and writers for input tables, master CSV files, feed archives, exports and warehouse tables."""
