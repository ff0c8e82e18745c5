"""frictionlens: find recurring problems in member mail and call transcripts with Spark.

The library reads raw mail, call transcripts and replies of external scorers and
groupers, turns them into canonical records and graded problem signals, rolls the
signals up per category, decides which ones are urgent, keeps alert state, groups
signals into ranked themes and publishes alert and digest tables.  The original
message text never reaches a stored table.

Layout
------
sources/     raw inputs: consent and targeting gates, canonical records, cursors
functions/   column expressions: text clean-up, lexicon matching, grade clamping
operators/   DataFrame operators: extraction, roll-ups, alerts, themes, checks
plans/       named end-to-end plans and jobs over an input folder and a store
streaming/   Structured Streaming variants of the ingest and state jobs
"""

__all__ = ["session"]
