"""Readers and writers for input tables, raw bundle directories, exports and result tables."""
