"""Named queries, each running a job or report on a directory of marketplace tables.

Every public function in the query modules takes ``(spark, data_dir)`` and returns a DataFrame.
Queries that persist data also take a dedicated ``work_dir``. Rerunning with the same ``work_dir``
resumes or refreshes its contents. If it is omitted, they use scratch space.
"""
