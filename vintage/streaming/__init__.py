"""Structured Streaming jobs that keep warehouse outputs current as rows land.

Each job reads an input as a file stream, handles every micro-batch with
``foreachBatch`` and stops once it has caught up (``availableNow``).  Progress
lives in a checkpoint folder, so a rerun after a stop continues from the last
committed batch.  Every write replaces whole partitions named by the batch or
by a key bucket, so a batch that runs again after a failure rewrites the same
partitions instead of adding rows twice.
"""
