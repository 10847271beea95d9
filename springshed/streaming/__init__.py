"""Streaming jobs that incrementally update stored tables as new source files arrive.

Each call processes the files that have arrived since the previous call, in micro-batches of at
most ``files_per_batch`` files, and returns the stored table. Calling it again with the same target
resumes from the checkpoint, whether or not the previous call succeeded.
"""
