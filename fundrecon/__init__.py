"""fundrecon: fund holdings ingestion, price reconciliation and performance ranking on Spark.

Every operator is a DataFrame -> DataFrame function built from native Spark
expressions; I/O sits at the edges in ``fundrecon.sources`` and the streaming
jobs in ``fundrecon.streaming``.
"""

__version__ = "0.1.0"
