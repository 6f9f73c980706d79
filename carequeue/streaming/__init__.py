"""Tables maintained incrementally with Structured Streaming.

Source rows may arrive out of order and arbitrarily late, so none of these streams uses a watermark. Each table's
contents are independent of how the rows are split into micro-batches.
"""
