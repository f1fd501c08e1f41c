"""kithweave: friendship-graph and business-review analytics on Spark DataFrames.

The library is organised as

- ``sources``   readers and writers for the tables and text formats the jobs exchange,
- ``functions`` reusable column expressions (token cleaning, pair keys, orderings),
- ``operators`` DataFrame -> DataFrame building blocks (joins, pair generation,
                aggregates, top-k, iterative graph algorithms, sketches),
- ``plans``     the named end-to-end queries, one function per query,
- ``streaming`` Structured Streaming jobs over landed review files,
- ``jobs``      command-line launchers that read folders and write text output.
"""

__version__ = "0.1.0"
