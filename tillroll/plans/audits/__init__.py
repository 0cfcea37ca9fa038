"""Data quality checks for errors in sale lines that would silently distort a report."""
