"""Structured Streaming jobs that update tables incrementally as link files and revisions arrive.

Each job streams a directory of Parquet files into a :class:`~locusrank.sources.versioned.VersionedTable`
under its output directory, committing one version per micro-batch. The checkpoint is stored next to the table,
so a job restarted with the same output path resumes where it stopped.
No job uses a watermark, so late-arriving revisions are never dropped.
"""
