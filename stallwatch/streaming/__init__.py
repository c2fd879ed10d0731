"""Tables maintained incrementally from streams of orders, line items and reviews.

Line items and reviews can arrive months late and must still be counted, so no query uses a
watermark. State is a few numbers per key, and results do not depend on batching or arrival order.
"""
