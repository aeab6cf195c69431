"""quarry: batch and streaming analytics jobs written as Spark DataFrame plans.

Five workloads share one package:

* shopping activity logs: validation of raw lines, item, seller and brand
  rankings, buyer demographics, user-seller features and two linear
  classifiers;
* friend lists: edges, merged adjacency, common friends and recommendations;
* a text corpus: cleaned word counts, top words and approximate sketches;
* points: k-means with the centres of every step kept, and distance tables;
* a sparse column-family student table: upserts resolved by version,
  scans, row views and incremental merges.

Every operator is a function from DataFrames to a DataFrame; ``quarry.plans``
binds them to input tables and output paths, and ``quarry.streaming`` keeps
the same results current over arriving files.
"""

__version__ = "0.1.0"
