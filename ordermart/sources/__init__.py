"""Dataset declarations, readers, writers and catalog operations."""
