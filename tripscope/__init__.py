"""Trip segmentation and word frequency jobs on Spark.

The package turns raw taxi trip records into a cleaned feature table,
correlates and standardizes the features, reduces them with principal
components, clusters the trips with k-means and publishes samples and
scores; it also counts normalized words over large text corpora and merges
partial word counts.  Everything is expressed with the DataFrame API so
Catalyst plans the work; only model-sized results reach the driver.

Sub-packages:

* ``functions``  -- column expressions (calendar parts, ratios, tokens, ...)
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, stats, k-means, ...)
* ``sources``    -- readers and writers (Parquet, text, TSV, JDBC)
* ``plans``      -- end-to-end jobs and the table-folder entry points
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
