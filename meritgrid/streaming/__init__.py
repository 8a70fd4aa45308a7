"""Structured Streaming jobs that incrementally update tables as data arrives.

Hourly records can arrive years late and must still be processed, so there are no watermarks. State that never expires
is stored in the output tables instead of the executors' state stores. Each checkpoint is tied to its output table.
"""
