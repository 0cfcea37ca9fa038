"""Shared storage utilities for small metadata files and intermediate scratch tables."""
