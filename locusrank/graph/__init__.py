"""Graph algorithms for the gene network: proximity to known genes beyond two hops, and structural metrics.

Iterative algorithms checkpoint to shared storage after each iteration, so losing an executor costs one iteration.
"""
