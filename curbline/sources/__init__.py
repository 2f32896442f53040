"""Readers and writers for Parquet tables, CSV downloads, GeoJSON layers, exports and scratch storage."""
