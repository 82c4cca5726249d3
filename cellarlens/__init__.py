"""Purchase-history analytics and order-page extraction on Spark.

`cellarlens.plans` holds the jobs, each a function of (spark, base_dir) returning a
DataFrame; `cellarlens.operators` holds the DataFrame-to-DataFrame building blocks,
`cellarlens.functions` the Column expressions, `cellarlens.sources` the readers and
writers, and `cellarlens.streaming` the incremental versions of the jobs.
"""
