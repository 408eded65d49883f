"""Readers and writers: text lines, whole files, tar.gz archives, CSV, JSON, GeoJSON
and versioned table snapshots."""
