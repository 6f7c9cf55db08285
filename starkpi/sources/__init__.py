"""Readers and writers: Parquet stars, exact CSV interchange, laid-out fact tables and a
typed warehouse load with quarantine."""
