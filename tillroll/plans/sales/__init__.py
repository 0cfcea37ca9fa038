"""Sales shares by buyer, area, hour and category set, and their trends over time."""
