"""Parsers that split CSV and TSV lines into cells.

``from_csv`` pads or truncates a line to fit its schema, so it cannot report the original cell count. It
also handles stray quotes differently from the spreadsheets that produce the uploads.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# Matches the contents of a quoted cell. Possessive quantifiers avoid backtracking on long cells.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def parse_delimited_line(line_column: str) -> Column:
    """Split a CSV line into unquoted, whitespace-trimmed cells. An unclosed quote runs to the end of the line."""
    raw_cells = regexp_extract_all(
        concat(lit(","), line_column), lit(f',((?:"{_QUOTED_TEXT})?+[^,]*+)'), 1
    )
    return transform(raw_cells, lambda cell: btrim(_unquote(cell), lit(WHITESPACE)))


def parse_tsv_line(line_column: str, min_cells: int, max_cells: int) -> Column:
    """Split a TSV line into unquoted cells. Return null if the cell count is out of range or a quote is unclosed."""
    line = concat(lit("\t"), line_column)
    cell_pattern = f'\t("{_QUOTED_TEXT}"|(?!")[^\t]*+)'
    is_parseable = line.rlike(rf"^(?:{cell_pattern}){{{min_cells},{max_cells}}}\z")
    return when(
        is_parseable,
        transform(regexp_extract_all(line, lit(cell_pattern), 1), _unquote),
    )


def _unquote(cell: Column) -> Column:
    quoted, suffix = (
        regexp_extract(cell, f'(?s)^"({_QUOTED_TEXT})"?(.*)', group) for group in (1, 2)
    )
    return when(
        cell.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(cell)
