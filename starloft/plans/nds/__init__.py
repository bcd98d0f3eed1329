"""Load jobs for the normalized data store (NDS), which stores each attribute once."""
