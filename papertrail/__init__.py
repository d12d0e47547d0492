"""Spark jobs and reports for a warehouse of research papers and their code repositories.

The package loads paper and link dumps, extracts library dependencies from landed
repository manifests, matches push events to linked repositories, refreshes those
tables incrementally, and builds reports and data checks over them. Every step is a
function over DataFrames, so Catalyst plans, prunes and partitions the work.

Sub-packages:

- ``functions``: column expressions (date parsing, URL keys, payload decoding, tokenizers).
- ``sources``: readers and writers for dumps, the event archive and warehouse tables.
- ``operators``: joins, aggregations, checks, graph components and models over DataFrames.
- ``plans``: end-to-end queries and jobs that take a data folder or warehouse root.
- ``streaming``: Structured Streaming versions of the activity jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
