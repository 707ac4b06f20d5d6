-- Words without punctuation, by file
SELECT lower(word) AS word, path, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT path, line_no,
             unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{N}]*[\p{L}\p{N}][\p{L}\p{M}\p{N}]*')) AS word FROM text_lines)
GROUP BY 1, 2
