"""Structured Streaming: windowed and keyed aggregates, stateful operators and sinks.

Streams are read with ``readStream`` from a broker or a landing folder, transformed with
the same functions as batch DataFrames, and written with a checkpoint so that a restarted
query resumes where it stopped: file sinks commit through their metadata log (exactly once),
other sinks are made idempotent per micro-batch.
"""
