"""Structured Streaming versions of the incremental jobs: filing ingestion and price loading.

Both read landed files as a stream and append through ``foreachBatch``. Each micro-batch
writes its own ``batch=<id>`` folder in overwrite mode, so a batch replayed after a
failure replaces its earlier attempt instead of appending twice; the checkpoint records
which landed files were consumed.
"""
