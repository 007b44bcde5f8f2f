"""courierflow: courier-fleet tracking as Spark DataFrame jobs.

From two keyed logs, courier positions and courier statuses, the package
decodes JSON payloads (leniently or strictly), snaps coordinates to a
0.1-degree grid, keeps a status table per courier and enriches positions
with it, joins statuses to positions within five minutes, maintains the
courier table and the free-courier table with explicit deletes, and computes
windowed distinct counts, running means and great-circle distances.

Every job is a function from DataFrames to a DataFrame; batch and
Structured Streaming share the same column expressions.
"""

__version__ = "0.1.0"
