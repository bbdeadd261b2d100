"""tidemark: change-data-capture analytics on Apache Spark.

Change events from a database's change topics are appended to a Bronze log,
folded into current-state Silver tables that honour deletes and late events,
checked by data tests, and summarised in Gold tables and CSV reports.  The
log can be read as of any past load, tables can evolve their schema, and
Gold can be reconciled against the source database.

Modules:
    spec        table specifications that drive all layers
    functions   column expressions for decoding and typing change records
    operators   DataFrame-to-DataFrame operators (changes, state, history,
                quality, marts, layout)
    sources     topic and table readers, key-range reads, CSV export
    streaming   the Bronze ingest stream and the streaming Silver upsert
    plans       the jobs: each takes a session and a data folder
"""

__version__ = "0.1.0"
