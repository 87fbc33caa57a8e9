"""Structured Streaming versions of the accounting and control-chart jobs.

Rows of a sheet may arrive in any order and a late row can change earlier
results (fills, first samples, limits), so the streams do not keep per-row
state. Each micro-batch:

1. stages its raw rows under ``staged/batch_id=<id>/source_id=<s>`` (a replay
   of the same batch overwrites the same folder, so nothing doubles);
2. recomputes the results of only the sources it touched from all their
   staged rows;
3. overwrites exactly those sources' partitions of the result table.

Progress is kept in the stream checkpoint, so a restarted query resumes after
the last committed batch.
"""
