"""Structured Streaming jobs.

State that Spark's built-in stateful operators cannot express exactly lives
in tables under the shared folder.  Each micro-batch writes its output to
its own ``micro_batch=N`` folder with overwrite, so a replayed batch replaces
what its first attempt wrote, and every read of earlier state is limited to
``micro_batch < N``, so a replay sees exactly what the first attempt saw.
"""
