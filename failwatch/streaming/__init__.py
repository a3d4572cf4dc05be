"""Structured Streaming jobs over arriving fail records and feed archives.

Every job runs from a checkpoint location, so a stopped or failed run resumes
where it left off. Sinks are idempotent per micro-batch (a replayed batch
rewrites exactly what it wrote before) or are Spark's exactly-once file sink.
"""
