"""Generic DataFrame -> DataFrame operators.

Every operator is lazy: it only declares a plan.  Aggregates use functions
that Spark can split into partial (map-side) and final steps, so a key that
holds a large share of the rows is pre-aggregated before any shuffle.
"""
