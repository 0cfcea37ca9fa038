"""Writers for text reports and Parquet tables."""

from tillroll.sinks.reports import Layout, with_report_line, write_report
from tillroll.sinks.tables import write_table

__all__ = ["Layout", "with_report_line", "write_report", "write_table"]
