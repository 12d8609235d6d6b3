"""Structured Streaming jobs.

Each job reads a table folder as a stream, keeps its progress in a
checkpoint under the shared work folder, and writes its sink so that a
stop and restart neither loses nor repeats rows: file sinks commit through
their own log, and ``foreachBatch`` writers replace exactly the output of
the batch they are given, so a replayed batch rewrites the same result.
"""
