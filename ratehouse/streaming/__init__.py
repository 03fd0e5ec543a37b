"""Streams that keep stored tables current.

A correction may arrive at any time, so there is no watermark and no row is ever dropped as late.
State that can never expire would only grow in the executors' state stores. It lives in stored tables
instead, of which each micro-batch reads and rewrites just the part that it touches.
"""
