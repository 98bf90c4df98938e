"""Structured Streaming jobs: continuous inbound-file ingest and live monthly spend.

Both jobs keep their progress (and, for the aggregate, its state) in a
checkpoint folder, so a stopped query resumes where it left off without
losing or repeating rows.  Outputs are written per micro-batch in a way that
a replayed batch overwrites its own earlier attempt.
"""
