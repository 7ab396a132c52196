-- Reference result: part graph edges.
WITH e AS (
  SELECT a.l_partkey + 1 AS src, b.l_partkey + 1 AS dst
  FROM lineitem a JOIN lineitem b
    ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber + 1
  WHERE a.l_returnflag = 'R' AND a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL
)
SELECT src, dst FROM e
