"""Structured Streaming jobs.

Every job here is a transformation of a streaming DataFrame plus a sink that
is safe to replay: a micro-batch that is re-run after a failure rewrites the
same output (directories keyed by the batch id, or dynamic partition
overwrite of the days it closes), so restarts from the checkpoint neither
lose nor duplicate rows.
"""
