"""pitforge: point-in-time feature, label and model jobs on Spark.

Every job takes DataFrames (or table paths) and returns DataFrames, so it can be
composed, explained and run on any cluster size. Auction-specific column lists
and thresholds live in :mod:`pitforge.presets`.
"""

__version__ = "0.1.0"
