"""I/O for input tables, sheet exports, stored tables and shared scratch space."""
