"""Read archived API responses and load files, and manage catalog tables."""
