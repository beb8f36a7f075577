"""dimflow: warehouse dimension loads and mapping lineage on Spark DataFrames.

Two halves:

* row operators for dimension loads (lookups, routers, snapshot merges,
  sequences, aggregators, flat-file sources and sinks) together with the
  mapping language's scalar functions and type map;
* catalog and lineage jobs over exported mapping metadata (flattening of
  export documents, field-level edges, transitive column lineage,
  dependency levels, inventories and coverage reports).

Every job is a lazy DataFrame plan; the few that must persist state (new
dimension snapshots, quarantine tables, resumable iterations, streams)
write under the session's checkpoint directory.
"""

__all__ = ["session"]
