"""Batch jobs. Each ``run_*`` function writes its tables to an output directory and returns the main table.

Every write overwrites its target, so an interrupted job can safely be rerun.
"""
