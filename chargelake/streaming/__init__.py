"""Structured Streaming jobs.

Each job is a class whose ``start`` takes any streaming DataFrame and returns the running query, plus a job function
that processes all available files of an input table. When restarted with the same output directory, a job resumes
from its checkpoint, and replaying a micro-batch is idempotent.

No job uses a watermark, because a hospital may resend a load months later and late rows must not be dropped.
Row-level state is therefore kept in tables rather than in the state store, where it could never be evicted.
Each micro-batch reads only the data for its own hospitals or loads from those tables.
"""
