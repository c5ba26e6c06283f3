"""Structured Streaming jobs that run the checks on incoming files.

Each ``*_monitor`` function builds a ``Monitor`` that can run indefinitely. The corresponding
``stream_*`` function processes the available files, stops, and returns the stored result. Calling
it again with the same ``work_dir`` resumes from the streaming checkpoint.
"""
