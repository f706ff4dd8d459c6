"""Structured Streaming jobs over the readings topic.

The topic is read either from Kafka or, offline, from a folder where topic
records land as Parquet rows with the same columns (topic, partition,
offset, key, value, timestamp).  Every job keeps its progress in a checkpoint
folder, writes each micro-batch idempotently (a replayed batch replaces its
own output) and never drops an event for being late in event time.
"""
