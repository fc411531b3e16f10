"""A random forest implementation for large, sparse datasets.

MLlib's trainer caches four bytes per row and feature, including zeros. Here, ``binning`` stores only non-zero entries,
``growing`` aggregates class counts over them with one Spark job per tree level, ``splits`` selects each node's split
from its counts, and ``trees`` converts the result to a standard MLlib model that can be scored and saved as usual.
``scoring`` computes that model's class probabilities in batches.
"""
