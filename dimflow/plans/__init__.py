"""Jobs: dimension loads, staging reads, catalog and lineage reports.

Each public job takes a SparkSession and the folder holding the input
tables and returns a lazy DataFrame (jobs that must persist state write it
under the session's checkpoint folder first and return what they wrote).
"""
