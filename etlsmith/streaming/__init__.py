"""Structured Streaming: sources, sinks, runners and the stream jobs built on them.

Every source yields the same message shape (at least a ``payload`` text
column), so one transformation serves socket, folder and topic input alike.
Jobs never delete their checkpoint or output at start; a restart resumes
from the checkpoint.
"""
