"""Web-session analytics and purchase prediction as PySpark DataFrame jobs.

Subpackages:

- ``sources``: table scans, shard ranges, delimited-file loads, zip archives,
  datasets (catalog databases) and table profiles.
- ``functions``: column expressions shared by the jobs (NULL filling, session
  keys, model grades, word keys).
- ``operators``: ranking, feature encoding, logistic-regression training,
  model storage, scoring and evaluation.
- ``plans``: the end-to-end jobs over the session, word and names tables.
- ``streaming``: the Structured Streaming jobs over daily session shards.

Every job is a function ``(spark, data_folder) -> DataFrame``; run one from a
shell with ``python -m visitml <module>:<function> <data_folder>``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
