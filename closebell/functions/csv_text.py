"""Parse CSV text stored in a column, for inputs whose schema varies from file to file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# A field is treated as quoted only if its closing quote ends it, so an unmatched quote corrupts at most one line.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_TAIL = rf'{_QUOTED_CONTENT}"(?=,|\r?\n|\r?\z)'
_QUOTED_FIELD = f'"{_QUOTED_TAIL}'
_UNQUOTED_FIELD = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD = f"(?:{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)\r?\n?"


def parse_csv_records(content: Column) -> Column:
    """Split file content into records, stripping the BOM and line terminators but keeping quoted line breaks."""
    return split_records(
        F.when(
            content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
        ).otherwise(content)
    )


def split_records(text: Column) -> Column:
    """Split a chunk that starts at a record boundary, like ``parse_csv_records`` but without BOM handling."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def may_open_quoted_field(line: Column) -> Column:
    """Return whether a line could open a multiline quoted field, or null if it has no unpaired quote."""
    return _match_if_unpaired_quote(line, rf'(?:\A|,)"{_QUOTED_CONTENT}\z')


def may_close_quoted_field(line: Column) -> Column:
    """Return whether a line could close a multiline quoted field, or null if it has no unpaired quote."""
    return _match_if_unpaired_quote(line, rf"\A{_QUOTED_TAIL}")


def csv_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def find_header_position(name: str, header: Column) -> Column:
    """Return the 1-based position of the first header field equal to ``name``, or null if there is none."""
    return F.nullif(F.array_position(header, name), F.lit(0)).cast("int")


def _match_if_unpaired_quote(line: Column, pattern: str) -> Column:
    return F.when(
        line.contains('"') & ~line.rlike(rf"\A{_QUOTED_CONTENT}\z"), line.rlike(pattern)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD}"), unquoted).otherwise(field)
