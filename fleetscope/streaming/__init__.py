"""Structured Streaming jobs.

Each job reads its input tables as streams, incrementally updates tables under ``out_dir``, and returns
the persisted result. Rerunning with the same ``out_dir`` resumes from the checkpoint. The tables and
the checkpoint must stay in sync, so keep or delete the directory as a whole.

Events can arrive days late and must still be processed, so jobs use no watermark unless documented
otherwise. State is stored in Parquet tables, partitioned so that each micro-batch reads only what it needs.
"""
