"""Ingestion of export files and the till feed, and maintenance of the resulting tables."""
