"""Jobs: each reads the tables under a base folder and returns a DataFrame.

The table jobs take (spark, base), where `base` is the folder holding the
tables, one Parquet file or folder per table name. `streams.topic_minute_means`
is the long-running job against a broker and returns its streaming query.
Beside each job's module sits DuckDB SQL that states the job's result.
"""
