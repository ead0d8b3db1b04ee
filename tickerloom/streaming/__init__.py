"""Streaming jobs that incrementally update stored tables as new data arrives.

A provider may restate any date at any time, so late data must always be accepted and a watermark
would only drop it. The jobs therefore keep no state in the executors. Each micro-batch is reduced
and merged into stored tables, which makes results independent of batch order and size.
"""
