-- Reference result: adjacency text edges.
WITH tok AS (
  SELECT line_id, record FROM (
    SELECT line_id, unnest(regexp_split_to_array(regexp_replace(value, ', +', ',', 'g'), '[ \t]+')) AS record
    FROM adjacency_text
  ) WHERE record <> ''
),
fld AS (
  SELECT line_id, record, string_split(replace(replace(record, '[', ''), ']', ''), ',') AS f FROM tok
),
cls AS (
  SELECT line_id, record, f, len(f) AS nf, f[1] AS first_f, f[len(f)] AS last_f,
         CASE WHEN len(f) > 2 THEN f[2:len(f) - 1] ELSE []::VARCHAR[] END AS mid
  FROM fld
),
chk AS (
  SELECT *, CASE
    WHEN length(record) - length(replace(record, '[', '')) <> length(record) - length(replace(record, ']', ''))
      THEN 'unbalanced_brackets'
    WHEN nf < 2 THEN 'too_few_fields'
    WHEN NOT (regexp_full_match(first_f, '[+-]?[0-9]+') AND TRY_CAST(first_f AS BIGINT) IS NOT NULL) THEN 'bad_id'
    WHEN len(list_filter(mid, lambda x: NOT (x IN ('', 'null')
         OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)))) > 0 THEN 'bad_link'
    WHEN NOT regexp_full_match(last_f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_rank'
  END AS reason
  FROM cls
),
rec AS (
  SELECT DISTINCT TRY_CAST(first_f AS BIGINT) AS id,
         list_transform(list_filter(mid, lambda x: x NOT IN ('', 'null')),
                        lambda x: CASE WHEN TRY_CAST(x AS BIGINT) = 0 THEN NULL ELSE TRY_CAST(x AS BIGINT) END) AS out_links,
         TRY_CAST(last_f AS DOUBLE) AS rank
  FROM chk WHERE reason IS NULL
)
SELECT id AS src, unnest(CASE WHEN len(out_links) > 0 THEN out_links ELSE [NULL]::BIGINT[] END) AS dst FROM rec
