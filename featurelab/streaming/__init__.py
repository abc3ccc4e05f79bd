"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the available data and stops. Rerun it with the same `output`, on a schedule or after a
failure, to resume from its checkpoint. Late data is always accepted, so none of the jobs uses a watermark.
"""
