"""Select the most likely causal genes at each locus from model scores and a protein network, using Spark."""

from locusrank.rules import AS_WRITTEN, INTENDED, Rules

__all__ = ["AS_WRITTEN", "INTENDED", "Rules"]
