"""Structured Streaming versions of the batch runs and monitors.

Late data is never dropped, so there are no watermarks, and Spark's state store holds only bounded state,
such as one row per feed. Unbounded state is stored in the lake's tables instead. Every step
is idempotent, so replaying a micro-batch after a restart has no effect.
"""
