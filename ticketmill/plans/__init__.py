"""Batch jobs and queries.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take ``output_dir``.
Reusing an ``output_dir`` safely resumes or reruns the job. If it is omitted, the job writes to a
new directory in the shared scratch space.
"""
