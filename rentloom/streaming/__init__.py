"""Streaming jobs that update tables incrementally as input arrives.

Records can arrive days late or more than once, and none may be lost. No job therefore uses a watermark, and each
produces the same tables regardless of arrival order, batching or restarts.

Each ``start_*`` function returns a running query. The ``stream_*`` functions run one over all available input,
write to a scratch folder, and return the final table.
"""
