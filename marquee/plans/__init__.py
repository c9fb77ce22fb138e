"""Whole jobs: building all catalogue tables from one export and publishing them."""
