"""Spark jobs: profiling, keys, references, inventory, sampling, shaping, bounded queries, logs."""
