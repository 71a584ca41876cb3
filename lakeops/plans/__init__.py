"""Runnable jobs of (spark, folder) over a folder of warehouse tables, the
permission check suite, and the incremental archive export."""
