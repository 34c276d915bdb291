"""Spark-native document retrieval, question answering, chat, and motor-contract analytics.

The package is organised by the role each piece plays in a Spark job:

* ``tessera.sources``   -- reading tables, landed corpus files and persisted vector indexes.
* ``tessera.functions`` -- column-level helpers (text, vectors, formatting) and the
  pluggable embedder and generator interfaces.
* ``tessera.operators`` -- DataFrame -> DataFrame operators, one module per domain.
* ``tessera.plans``     -- whole jobs and the named queries over a folder of tables.
* ``tessera.streaming`` -- Structured Streaming versions of the question and chat jobs.
"""

__version__ = "0.1.0"
