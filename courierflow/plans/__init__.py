"""Named jobs of the courier application, each a function of (spark, tables_dir).

`tables_dir` is the folder holding the landed tables as `<name>.parquet`.
Every job returns a DataFrame; jobs that persist a derived stream or table
write it under the session's shared folder (`spark.checkpoint.dir`) first and
return what they read back.
"""
