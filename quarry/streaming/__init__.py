"""Structured Streaming jobs that keep batch results current as files arrive.

Each job reads a folder of arriving Parquet files, keeps its progress in a
checkpoint folder (so a restarted run neither loses nor repeats input), and
writes every micro-batch into its own ``batch_id`` partition of the output
table.  Once all input has arrived, the ``current_*`` readers return exactly
what the batch job returns over the whole input.
"""
