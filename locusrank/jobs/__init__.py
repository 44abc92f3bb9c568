"""Batch jobs. Each reads from input locations, writes its results to an output folder and returns the main result."""
