"""Structured Streaming jobs that keep the warehouse current as files land.

Landed files are checked first, and the rows of valid ones are stored for the stream that
uses them. That stream remembers the keys it has seen in Spark's state store, so the work of a
batch follows its own size. Its checkpoint and its results move on together: a stop at any
point is followed by a restart that neither loses nor repeats a row.
"""
