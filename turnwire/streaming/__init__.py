"""Structured Streaming jobs.

Each job starts a query and returns it. Without a ``poll_interval``, the query processes all available input and stops.
With one, such as ``"10 minutes"``, it keeps running. In both modes it resumes from its checkpoint in the warehouse.

Late data is always accepted, so there are no watermarks. Per-record state is kept in the output tables rather than the
state store.
"""
