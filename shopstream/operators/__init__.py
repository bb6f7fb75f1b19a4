"""DataFrame-to-DataFrame operators: session building blocks and reports.

Every operator takes lazy DataFrames and parameters and returns a lazy
DataFrame; none triggers an action. Input tables follow the declared schemas
in :mod:`shopstream.sources.schemas`.
"""
