"""I/O for input tables, JSON documents, folders and the catalog."""
