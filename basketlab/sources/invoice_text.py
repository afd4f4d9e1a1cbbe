"""Parse raw CSV export lines of invoice lines into typed rows.

Exports are concatenated files, so the header recurs, some lines end in a
carriage return, some are blank, wrapped in blanks, truncated, or come from
an older writer that did not quote (a comma inside a description then adds
fields).  Parsing runs on the executors as column expressions: one pattern
validates the whole record, a second extracts its fields.  Lines that do not
form a valid record are kept aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header line of an export, as written by the exporting tool.
INVOICE_TEXT_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,InvoiceDateWS,CustomerID,Country"

# Output columns, in field order.
FIELD_COLUMNS = [
    ("invoice_no", "string"),
    ("stock_code", "string"),
    ("description", "string"),
    ("quantity", "int"),
    ("invoice_date", "string"),
    ("invoice_date_ws", "string"),
    ("customer_id", "bigint"),
    ("country", "string"),
]

# One CSV field: quoted (inner quotes doubled), unquoted (not starting with
# a quote, no comma), or empty.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Fields of a line that a comma was put before, so that an empty first field counts.
_FIELD_AT = rf",({_FIELD})"
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_OUTER_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def parse_lines(lines: DataFrame, value_col: str = "value", empty_description_as_null: bool = True) -> DataFrame:
    """Parse CSV export lines to invoice columns, with ``reason`` and ``value`` of the lines that are no record.

    A line is cleaned of one trailing carriage return and outer white space;
    empty lines and header lines (wherever they occur) are skipped.  Every
    other line becomes a row when it has exactly eight well-formed fields, a
    whole-number ``Quantity`` in int range (or empty) and a whole-number
    ``CustomerID`` in bigint range (or empty).  Empty fields become NULL,
    except the description when ``empty_description_as_null`` is false.

    A line that is no record keeps its original text in ``value`` and has a
    ``reason``: ``bad_quoting``, ``field_count``, ``bad_quantity`` or
    ``bad_customer_id``.  Both are NULL for records.
    """
    line = F.regexp_replace(F.regexp_replace(F.col(value_col), r"\r$", ""), _OUTER_BLANKS, "")
    staged = lines.select(F.col(value_col).alias("value"), line.alias("line")).filter(
        (F.col("line") != "") & (F.col("line") != INVOICE_TEXT_HEADER)
    )
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_FIELD_AT), 1)
    staged = staged.select("value", F.when(F.col("line").rlike(_RECORD), raw).alias("fields"))
    # Fields are unquoted before the numeric checks, so "12" reads as 12.
    staged = staged.select("value", "fields", F.transform("fields", _unquote).alias("cells"))

    def cell(i: int) -> Column:
        return F.get(F.col("cells"), i)

    qty, cust = cell(3), cell(6)
    qty_ok = (qty == "") | (qty.rlike(_WHOLE_NUMBER) & qty.try_cast("int").isNotNull())
    cust_ok = (cust == "") | (cust.rlike(_WHOLE_NUMBER) & cust.try_cast("bigint").isNotNull())
    reason = (
        F.when(F.col("fields").isNull(), F.lit("bad_quoting"))
        .when(F.size("fields") != len(FIELD_COLUMNS), F.lit("field_count"))
        .when(~qty_ok, F.lit("bad_quantity"))
        .when(~cust_ok, F.lit("bad_customer_id"))
    )
    out_cols = []
    for i, (name, typ) in enumerate(FIELD_COLUMNS):
        t = cell(i)
        v = t if (name == "description" and not empty_description_as_null) else F.when(t != "", t)
        if typ != "string":
            # Rejected lines are parsed too; their bad numbers must not fail the job.
            v = v.try_cast(typ)
        out_cols.append(v.alias(name))
    parsed = staged.select("value", reason.alias("reason"), *out_cols)
    # A one-row generator per line keeps filters on the result from being pushed
    # into the parse, so each line is matched once rather than once per use.
    parsed = parsed.select(F.inline(F.array(F.struct(*parsed.columns))))
    return parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Invoice rows and rejects ``(value, reason)`` of :func:`parse_lines`."""
    rows = parsed.where(F.col("reason").isNull()).select(*[name for name, _ in FIELD_COLUMNS])
    return rows, parsed.where(F.col("reason").isNotNull()).select("value", "reason")


def parse_invoice_text(
    lines: DataFrame, value_col: str = "value", empty_description_as_null: bool = True
) -> tuple[DataFrame, DataFrame]:
    """:func:`parse_lines` split into ``(rows, rejects)``; using both parses the lines twice."""
    return split_rejects(parse_lines(lines, value_col, empty_description_as_null))


def _unquote(x: Column) -> Column:
    """Field text without its enclosing quotes, doubled inner quotes made single."""
    inner = F.regexp_replace(F.substring(x, 2, 1 << 30), r'"$', "")
    inner = F.regexp_replace(inner, '""', '"')
    return F.when(x.startswith('"'), inner).otherwise(x)
