"""Structured Streaming jobs.  Each reads a table's landing folder as a file
stream, processes every micro-batch with the same operators as the batch
jobs, and writes one output folder per batch id.  A replayed batch rewrites
its own folder, so together with the query checkpoint every input row is
reflected exactly once however the input was split and however often the
job was stopped and restarted."""
