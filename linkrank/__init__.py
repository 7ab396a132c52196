"""linkrank: damped random-surfer ranking of large directed graphs on Spark DataFrames.

The package ranks the vertices of a link graph with the PageRank recurrence, redistributing the
rank that leaves the graph (dangling mass) over every vertex, for a fixed number of rounds or
until the ranks stop moving. Everything runs as Spark SQL plans; only a handful of scalars per
round (vertex count, dangling mass, rank total) ever reach the Spark driver.

Sub-packages:

* ``sources``   -- table readers with schema checks, adjacency-text reader/writers, graph generators
* ``functions`` -- column expressions (URL normalisation, fixed-point sums, fetch-status classes)
* ``operators`` -- graph shape operators, the per-round steps and the iterative ranking loop
* ``plans``     -- the jobs and reports built from the operators, one function per report
* ``streaming`` -- Structured Streaming ingestion of the link feed and incremental counts
"""

ALPHA = 0.85
"""Damping factor: probability that the surfer follows a link instead of jumping."""
