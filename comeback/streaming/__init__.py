"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run in the same `work_dir`, stops, and returns the
table it maintains. No job sets a watermark, because orders can be years late and duplicates can arrive at any time.
"""
