"""Sketch- and sample-based estimates with stated error, for queries too costly to run exactly."""
