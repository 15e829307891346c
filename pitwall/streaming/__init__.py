"""Incrementally update the lake from streams of landed files.

Corrections can arrive arbitrarily late and can retract rows, which neither watermarks nor
streaming aggregations support. The stored tables are therefore the only state, and micro-batch
merges into them are idempotent and order-independent.
"""
