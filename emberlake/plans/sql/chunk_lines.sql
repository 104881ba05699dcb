-- Each data line of a chunk with the chunk's header. Bodies with quoted cells are left to the unit tests.
WITH bodies AS (
    SELECT * EXCLUDE (payload),
           list_filter(string_split(replace(payload, chr(13), ''), chr(10)), lambda line: trim(line) <> '') AS lines
    FROM detection_chunks
    WHERE payload ILIKE '%latitude%'
)
SELECT * EXCLUDE (lines), string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS cells
FROM bodies
