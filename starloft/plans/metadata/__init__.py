"""The metadata layer: load monitoring, lineage and generated documentation."""
