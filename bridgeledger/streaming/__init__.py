"""Structured Streaming versions of the batch reports: sources, stateful folds and sinks."""
