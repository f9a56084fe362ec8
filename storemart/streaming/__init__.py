"""Near-real-time tables, maintained by Structured Streaming using the same definitions as the batch models.

Source data can arrive weeks late, so the streams have no watermark and never drop late rows.
"""
