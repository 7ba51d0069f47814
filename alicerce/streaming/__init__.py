"""Structured Streaming jobs that update warehouse tables as files arrive.

Changes and responses can arrive weeks late and must never be dropped, so no job sets a watermark.
Each job produces the same tables regardless of arrival order, micro-batch boundaries and
restarts.
"""
