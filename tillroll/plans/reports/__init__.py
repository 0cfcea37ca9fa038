"""Standing text reports built from export files: units, mean prices, daily sales and shares."""
