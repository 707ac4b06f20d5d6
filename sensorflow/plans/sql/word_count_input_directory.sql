-- Word counts over the text lines and the raw feed lines together.
SELECT word, count(*) AS count
FROM (SELECT unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM (SELECT line FROM text_lines UNION ALL SELECT line FROM reading_lines))
GROUP BY word
