"""tidemark: incremental change capture on Spark.

Moves new rows of a source table through CSV landing files and JSON messages into a
keyed target, and audits every hand-off on the way. Each step is a plain DataFrame
transformation shared by batch jobs and Structured Streaming queries:

* ``sources``   read the source table, the landing bucket and the message topic
* ``functions`` column expressions: strict casts, cursor parsing, CSV and JSON codecs
* ``operators`` DataFrame to DataFrame steps: cursors, versions, validation, dedup
* ``sinks``     CSV batches, keyed messages, keyed targets and the cursor store
* ``plans``     batch jobs that chain the steps over a data folder
* ``streaming`` checkpointed streaming jobs over landing files and the topic
"""

__version__ = "0.1.0"
