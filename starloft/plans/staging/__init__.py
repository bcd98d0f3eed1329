"""Load delivered files and manually entered feeds into typed staging tables."""
