"""Runnable jobs: each reads the tables under a data folder and returns or writes a result."""
