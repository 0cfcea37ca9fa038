"""Market basket analysis: receipt values, product associations and returns."""
