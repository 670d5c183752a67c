"""Topic folders, catalog tables and scratch space."""
