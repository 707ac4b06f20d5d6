-- Word counts over all text lines, empty token included.
SELECT word, count(*) AS count
FROM (SELECT unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM text_lines)
GROUP BY word
