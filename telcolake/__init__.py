"""telcolake: batch analytics and bookkeeping jobs for a mobile operator, on Spark.

Subpackages:

- ``sources``: reading and publishing snapshot folders of Parquet tables.
- ``functions``: shared column expressions and id numbering.
- ``operators``: views, reports, integrity checks, postings and sketches.
- ``plans``: runnable jobs binding a snapshot folder to operators and outputs.
- ``streaming``: Structured Streaming jobs over the usage feed and request streams.
"""
