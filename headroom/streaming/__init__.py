"""Structured Streaming jobs that incrementally update result tables as log rows arrive.

Rows can arrive weeks late and be backdated by months, so no job sets a watermark or drops late data. Every
job produces the same final table regardless of batch order, batch size or the number of restarts.
"""
