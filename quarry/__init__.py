"""quarry: turn mixed-format record files into clean tables and reports on Spark.

The library ingests CSV lines, JSON arrays, ``key::value`` text blocks,
two-blank delimited lines, MessagePack and plain pickled records; conforms
them to typed schemas while quarantining malformed records; numbers rows with
dense ids; replays ordered change logs over table snapshots; and answers
filter, join, aggregate and top-k reports with JSON export.

Every job is a plain function from DataFrames (or a data folder) to
DataFrames.  Sub-packages:

* ``quarry.functions`` - column expressions that conform raw text to types.
* ``quarry.sources``   - readers that turn raw file tables into record rows.
* ``quarry.operators`` - dense ids, reports, change replay and sinks.
* ``quarry.plans``     - the catalogue, songs, products and cars jobs.
* ``quarry.streaming`` - the same loads and replays as restartable streams.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
