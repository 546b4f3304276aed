"""Structured Streaming forms of the feed jobs.

Every job takes a streaming DataFrame (for example
``spark.readStream.schema(...).option("maxFilesPerTrigger", 1).parquet(dir)``
over files landing in delivery order), writes to folders on shared storage
and keeps its progress in a checkpoint folder, so a stopped job restarted
with the same checkpoint neither loses nor repeats rows.

Sinks written with ``foreachBatch`` name each micro-batch's output after its
batch id and overwrite it, so a micro-batch replayed after a failure replaces
its own earlier attempt instead of adding to it.
"""

__all__ = [
           ]
