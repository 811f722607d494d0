"""Structured Streaming jobs. Late rows are never dropped, and restarts neither lose nor duplicate rows.

Each module has a ``start_...`` function that takes streams and returns running queries, and a
``stream_...`` job that processes all available input from the tables of a data folder and then returns
the stored result. Both resume from their checkpoint when rerun with the same ``out_dir``.
"""
