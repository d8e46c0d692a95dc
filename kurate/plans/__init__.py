"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the platform tables
it needs from that folder and returns the result DataFrame (lazy)."""
