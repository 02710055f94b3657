"""Structured Streaming forms of the ingest, table, changelog and window jobs.

Each job hands its micro-batches to ``foreachBatch`` and runs the distributed
operators of the batch jobs on them, continued from the state that the batch
before has stored: the time each log partition has reached, each movie's
totals, what was added to open windows.  Output and state go to ``batch_id=N``
folders, so a replayed batch overwrites itself.  A small progress table records
committed batches; readers only read batches listed there.
"""
