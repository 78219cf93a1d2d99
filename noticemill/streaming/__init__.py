"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Each call processes all available data and then returns; the next call with the same ``output_dir``
resumes from the checkpoint. Watermarks are not used, because rows can arrive months late and must
still be processed.
"""
