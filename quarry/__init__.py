"""quarry: data-mining jobs on Spark DataFrames.

The package is organised by layer:

* ``quarry.sources``   -- readers and writers (Parquet tables, delimited text, documents, CSV and text sinks)
* ``quarry.functions`` -- column-expression helpers (hashes, vector arithmetic, text rules)
* ``quarry.operators`` -- reusable operators over DataFrames (relational, similarity, graph, text,
  itemsets, factorization, models, Bloom filters and sampling)
* ``quarry.plans``     -- the jobs a data team runs, one function per job, each taking a session and
  the folder that holds the input tables
* ``quarry.streaming`` -- Structured Streaming versions of the stateless filters

Every operator returns a DataFrame; only scalars and model-sized results reach the driver.
"""

__version__ = "0.1.0"
