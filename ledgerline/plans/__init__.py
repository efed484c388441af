"""Runnable jobs: operators wired to a table folder with default parameters."""
