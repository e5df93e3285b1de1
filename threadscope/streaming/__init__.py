"""Structured Streaming jobs over the message log and landed listings.

Each job reads its source as a stream, keeps progress (and any state) in a
checkpoint, and writes through replay-safe sinks, so a restarted query neither
loses nor doubles rows.
"""
