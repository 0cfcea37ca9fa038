"""Demand, store, customer and product models, fitted to aggregates rather than individual lines."""
