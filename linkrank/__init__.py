"""Link analysis of wiki dumps on Spark.

Modules by layer:

* ``linkrank.functions``: column expressions for titles, links, rank keys and report text.
* ``linkrank.sources``: table scans with declared schemas, typed states,
  adjacency text, text reports and shared checkpoint storage.
* ``linkrank.operators``: DataFrame operators for parsing, graph reports,
  the rank loop, ordering, analyses, sketches and random walks.
* ``linkrank.plans``: end-to-end jobs, and each job over a folder of tables.
* ``linkrank.streaming``: the page change feed as a Structured Streaming job.
"""
