"""Built-in jobs over a directory of telemetry tables. Each job is a function of ``(spark, data_dir)``.

Jobs that write also take an ``out_dir``. Rerunning with the same directory resumes the job or is a no-op; if omitted,
they write to a new directory under ``spark.checkpoint.dir``. They read back and return the written output.

Most jobs have an accompanying ``.sql`` file with the equivalent DuckDB query (see ``millrace.plans.statements``).
"""
