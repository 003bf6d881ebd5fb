"""Structured Streaming jobs over placement CSV files landing in a folder.

Each job is ``start_*(spark, input_dir, output_dir, checkpoint_dir)`` returning
the running ``StreamingQuery``, plus ``read_*(spark, output_dir)`` giving the
current result.  Progress and state live in the checkpoint folder, so a
restarted job resumes where it stopped without losing or repeating rows.
"""
