"""Runnable jobs over a folder of raw feed tables."""
