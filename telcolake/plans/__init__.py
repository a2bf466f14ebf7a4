"""Runnable jobs: a snapshot folder in, reports or a new snapshot out."""
