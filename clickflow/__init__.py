"""clickflow: ad-click fraud filtering and stream word counts on Spark DataFrames.

The same DataFrame-to-DataFrame operators run over stored tables and inside
Structured Streaming micro-batches. See README.md for the jobs it provides.
"""

__version__ = "0.1.0"
