"""Data marts: persisted aggregates, one per subject area."""
