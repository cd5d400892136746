"""Structured Streaming jobs that update output tables with exactly-once semantics and never drop late data.

No job uses a watermark, because rows must be processed however late they arrive. Spark's state store
holds daily aggregates and previously seen IDs. All other aggregates are stored in the output table
itself, to which each micro-batch appends only its partial results.
"""
