"""Analyses of a gene selection: sensitivity, scoring method comparisons and result summaries."""
