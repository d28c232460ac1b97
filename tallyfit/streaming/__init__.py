"""Structured Streaming jobs that update tables incrementally and serve incoming requests.

The ``maintain_*`` functions, ``score_request_stream`` and ``answer_profiles`` each take a stream and an output
directory, process all available data and return. Rerunning with the same directory resumes from the checkpoint with
exactly-once semantics. No job sets a watermark, so late data is never dropped.
"""
