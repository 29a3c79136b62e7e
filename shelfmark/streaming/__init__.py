"""Structured Streaming jobs that incrementally update the tables of a store.

The ``build_*_job`` functions take streaming DataFrames from any source and return a ``StreamJob``. No job uses
a watermark: late rows are always processed, so results do not depend on arrival order or batch boundaries.
"""
