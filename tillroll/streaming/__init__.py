"""Tables updated incrementally by Structured Streaming as sale lines arrive.

POS lines can arrive weeks late and must still be counted, which rules out watermarks. Without one,
Spark's state store would grow without bound. Each stream is therefore stateless and keeps its state
in the target table: a micro-batch reads and rewrites only the affected partitions.
"""
