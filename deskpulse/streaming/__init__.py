"""Streaming jobs. Each reads an input table as a file stream and incrementally updates result tables.

By default a job processes all available files, stops, and returns its table. Rerunning it with the same
``output_dir`` resumes from its checkpoint. With ``poll_s`` it runs continuously and polls for new
files at that interval. ``files_per_batch`` limits the size of a micro-batch.

Files are expected in the order in which their rows arrived at the collector. Given that ordering,
results are independent of micro-batch boundaries and restarts.
"""
