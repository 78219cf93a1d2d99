-- The distinct lines of the comma-separated uploads, with their unquoted, stripped cells as a list.
SELECT *, list_transform(
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda raw: if(raw LIKE '"%',
                       replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                           || regexp_replace(raw, '^"(?:[^"]|"")*"?', ''),
                       raw)),
    lambda cell: regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS cells
FROM (SELECT DISTINCT * FROM inbox_lines WHERE feed IN ('inclusion', 'materials') AND line_no > 1)
