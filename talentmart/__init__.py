"""talentmart: a job-postings warehouse and analytics library on Apache Spark.

The library loads the four warehouse sources (companies, skills, postings and the
posting-skill bridge) into a checked star schema, builds the flat, skills, priority
and company marts, keeps them current with keyed merges and streams, and answers
questions about skill demand, pay and hiring with Spark DataFrames.
"""

__version__ = "0.1.0"
