"""End-to-end jobs that read a directory of tables and produce a result.

Every job is a function `(spark, data_dir, *, options...)` that returns a DataFrame and can be run
as `python -m seepwatch <job>`. Jobs that write output accept `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. Writes are idempotent: reusing an `output_dir` resumes or
reruns the job without creating duplicates.
"""
