"""Structured Streaming jobs over sales lines landing as Parquet files.

Every job reads the landing folder as a stream, keeps its progress and state in a
checkpoint folder, and writes its result so that a restart after a stop neither loses
nor double counts a line. ``run_available`` processes what has landed and returns.
"""
