"""Card-transaction screening on Spark.

Reads JSON transaction messages from a topic folder as a batch or a stream,
quarantines the ones that cannot be parsed, judges the rest with validity
rules and a fraud scorer, stores every verdict in a status table and sends
fraud and genuine transactions to two notification topics.

Subpackages:

* ``functions`` -- column expressions (decoding, time, label folds, geo).
* ``operators`` -- DataFrame-to-DataFrame steps of the screening chain and
  the analytics over messages, recorded replies and the status table.
* ``sources`` -- topic folders and catalog tables.
* ``streaming`` -- Structured Streaming jobs built from the same operators.
* ``plans`` -- named end-to-end jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
