"""Pipelines that store their results, and runnable jobs over a table folder."""
