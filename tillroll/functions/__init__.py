"""Column expressions over sale lines: measures, dates and text."""
