"""Continuous forms of the jobs, on Structured Streaming.

Window jobs declare event time with a watermark and emit each window once it
is final (append mode).  Order-sensitive jobs keep per-key state in a
``transformWithStateInPandas`` processor.  Every job takes a streaming
DataFrame of a feed and returns a streaming DataFrame; :mod:`runner`
starts it against a sink with a checkpoint, so a stopped job resumes where
it left off.
"""
