"""Streaming jobs. Each processes files as they arrive in its input tables and returns its final table.

By default a job processes all available data and stops; rerunning it with the same directories resumes from the
checkpoint. The checkpoint is stored in the output directory unless `checkpoint_dir` is set, and the two must always
be used together.
"""
