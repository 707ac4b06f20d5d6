-- Tokens at single spaces; trailing empty tokens dropped, '' gives one empty token.
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, word
FROM (
  SELECT line_id, unnest(toks) AS word, unnest(range(1, len(toks) + 1)) AS pos
  FROM (SELECT line_id,
               CASE WHEN line = '' THEN ['']
                    WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS toks
        FROM text_lines)
)
