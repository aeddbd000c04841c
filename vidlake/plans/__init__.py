"""Runnable jobs: each function takes a SparkSession and the folder holding
the input tables, wires sources, operators and sinks, and returns the
result as a DataFrame (for streaming and lake jobs, the sink read back)."""
