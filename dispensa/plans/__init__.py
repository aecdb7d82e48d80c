"""Runnable jobs: each binds the feed's tables in a folder to the operators."""
