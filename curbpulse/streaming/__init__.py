"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, so trips are counted however late they arrive. Spark's checkpoint tracks only the files in
each micro-batch. All other state is kept in the tables that the job already writes.
"""
