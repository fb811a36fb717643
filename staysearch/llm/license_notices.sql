-- Words, and places of four licence phrases, in every document.
WITH d AS (
  SELECT doc_id, list_filter(regexp_split_to_array(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), lambda w: w <> '') AS w
  FROM documents
), p AS (
  SELECT doc_id, len(w) AS n_words, list_filter(range(len(w)), lambda i:
           (w[i+1] = 'gnu' AND w[i+2] = 'general' AND w[i+3] = 'public' AND w[i+4] = 'license')
           OR (w[i+1] = 'apache' AND w[i+2] = 'license') OR (w[i+1] = 'cc' AND w[i+2] = 'by')
           OR (w[i+1] = 'mit' AND w[i+2] = 'license')) AS places
  FROM d
)
SELECT doc_id, n_words, len(places) AS n_base, list_min(places) AS first_word, list_max(places) AS last_word FROM p
