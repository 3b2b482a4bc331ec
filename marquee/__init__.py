"""marquee: ratings, catalogue, stream and graph analytics on Spark DataFrames.

Every job is a plain function over DataFrames. Batch and streaming inputs share
the same transforms; heavy lifting (joins, aggregates, windows, ALS, least
squares) stays inside Spark so it scales with the cluster.
"""

__version__ = "0.1.0"
