"""Typed loads of the JSON and CSV landing files, with rejects.

The landing area arrives as raw lines (``landing_records``: source_file, line_number,
line). Each source below turns its lines into typed bronze rows:

- JSON sources match keys to columns ignoring case, one object per line;
- CSV sources bind fields to columns by position, with a header line, optional
  double-quote quoting, and ``''``, ``NULL`` or ``null`` as NULL.

A line is rejected, never partly loaded, when a non-NULL value does not convert to
its column's type or is longer than the column allows; the reason is the first
failing column in table order, or ``'malformed'`` for a JSON line that is not an
object. Everything is a column expression, so a load is one distributed scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INVENTORY_PREFIX = "landing/inventory/"
STORES_FILE = "landing/store_locations.json"
SUPPLIERS_FILE = "landing/supplier_information.csv"
EMPLOYEES_FILE = "landing/employee_records.csv"

LANDING_COLS = ["source_file", "line_number"]


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # 'text', 'whole', 'decimal', 'date'
    limit: int | None = None  # text length limit; None: any length
    precision: int = 0
    scale: int = 0


def _text(name: str, limit: int | None = None) -> Field:
    return Field(name, "text", limit)


def _whole(name: str) -> Field:
    return Field(name, "whole")


def _decimal(name: str, precision: int, scale: int) -> Field:
    return Field(name, "decimal", None, precision, scale)


def _date(name: str) -> Field:
    return Field(name, "date")


INVENTORY_FIELDS = [
    _text("product_id", 50), _text("product_category", 100), _text("region", 100),
    _text("country", 100), _text("warehouse", 200), _whole("current_stock"),
    _whole("reorder_point"), _whole("lead_time"), _date("last_restock_date"),
]

STORE_FIELDS = [
    _text("store_id", 50), _text("store_name", 200), _text("store_type", 50), _text("region", 100),
    _text("country", 100), _text("city", 100), _text("address", 300), _whole("postal_code"),
    _decimal("square_footage", 10, 2), _whole("employee_count"),
]

SUPPLIER_FIELDS = [
    _text("supplier_id", 50), _text("supplier_name", 200), _text("product_category", 100),
    _text("region", 100), _text("country", 100), _text("city", 100), _whole("lead_time"),
    _decimal("reliability_score", 5, 2), _text("quality_rating", 10),
]

EMPLOYEE_FIELDS = [
    _text("employee_id", 50), _text("name", 100), _date("date_of_birth"), _date("hire_date"),
    _text("department", 100), _text("job_title", 200), _decimal("salary", 12, 2),
    _text("region", 100), _text("country", 100), _text("email", 200),
]

# CSV layouts of the tables that usually arrive typed.
TABLE_FIELDS = {
    "financial_transactions": [
        _text("transaction_id", 50), _date("transaction_date"), _text("transaction_type", 50), _decimal("amount", 12, 2),
        _text("payment_method", 50), _text("entity", 200), _text("region", 100), _text("account_code", 50),
    ],
    "promotions_data": [
        _text("promotion_id", 50), _text("product_category", 100), _text("promotion_type", 100),
        _decimal("discount_percentage", 5, 2), _date("start_date"), _date("end_date"), _text("region", 100),
    ],
    "marketing_campaigns": [
        _text("campaign_id", 50), _text("campaign_name", 200), _text("campaign_type", 100), _text("product_category", 100),
        _text("target_audience", 100), _date("start_date"), _date("end_date"), _text("region", 100),
        _decimal("budget", 12, 2), _whole("reach"), _decimal("conversion_rate", 5, 4),
    ],
    "customer_demographics": [
        _whole("customer_id"), _text("name", 100), _date("date_of_birth"), _text("gender", 20), _text("region", 100),
        _text("country", 100), _text("city", 100), _text("marital_status", 50), _decimal("annual_income", 12, 2),
    ],
    "product_reviews": [
        _whole("review_id"), _text("product_id", 50), _text("reviewer_id", 50), _text("reviewer_name", 100),
        _whole("rating"), _date("review_date"), _text("review_title", 200), _text("review_text"),
    ],
    "customer_service_interactions": [
        _text("interaction_id", 50), _date("interaction_date"), _text("interaction_type", 50), _text("issue_category", 100),
        _text("description"), _whole("duration_minutes"), _text("resolution_status", 50), _text("follow_up_required", 10),
        _whole("customer_satisfaction"),
    ],
    "logistics_and_shipping": [
        _text("shipment_id", 50), _text("order_id", 50), _date("ship_date"), _date("estimated_delivery"),
        _text("shipping_method", 50), _text("status", 50), _decimal("shipping_cost", 10, 2),
        _text("destination_region", 100), _text("destination_country", 100), _text("carrier", 200),
    ],
}

# Date layouts accepted in CSV files: ISO, US month/day/year, and day-month name-year.
CSV_DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy"]
JSON_DATE_FORMATS = ["yyyy-MM-dd"]

# Field texts read as NULL in CSV files.
CSV_NULL_TOKENS = ["", "NULL", "null"]

_WHOLE_RE = r"^[+-]?[0-9]+$"
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _to_date(text: Column, formats: list[str]) -> Column:
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def _round_decimal(d: Column, f: Field) -> Column:
    return F.round(d, f.scale).try_cast(f"decimal({f.precision},{f.scale})")


# ---------------------------------------------------------------------------------------
# Conversion of one field: returns (value, ok). ``ok`` is false only for a non-NULL input
# that does not convert or is too long.


def _json_convert(v: Column, vtype: Column, f: Field) -> tuple[Column, Column]:
    """Convert the JSON value ``v`` (a variant, with its type name ``vtype``) for field ``f``."""
    present = v.isNotNull() & ~F.is_variant_null(v)
    is_string = vtype == F.lit("STRING")
    is_scalar = ~(vtype.startswith("OBJECT") | vtype.startswith("ARRAY"))
    if f.kind == "text":
        s = F.try_variant_get(v, "$", "string")
        value = F.when(present & is_scalar, s)
        ok = ~present | (is_scalar & s.isNotNull() & (F.length(s) <= f.limit))
        return value, ok
    if f.kind == "whole":
        d = F.try_variant_get(v, "$", "decimal(38,10)")
        good = present & ~is_string & is_scalar & (vtype != F.lit("BOOLEAN")) & d.isNotNull() & (d == F.floor(d))
        as_long = d.try_cast("bigint")
        value = F.when(good, as_long)
        ok = ~present | (good & as_long.isNotNull())
        return value, ok
    if f.kind == "decimal":
        d = F.try_variant_get(v, "$", "decimal(38,10)")
        conv = _round_decimal(d, f)
        good = present & ~is_string & is_scalar & (vtype != F.lit("BOOLEAN")) & conv.isNotNull()
        return F.when(good, conv), ~present | good
    if f.kind == "date":
        s = F.try_variant_get(v, "$", "string")
        d = _to_date(s, JSON_DATE_FORMATS)
        good = present & is_string & d.isNotNull()
        return F.when(good, d), ~present | good
    raise ValueError(f.kind)


def _csv_value(s: Column, f: Field) -> Column:
    """The text ``s`` in the type of field ``f``, NULL if it does not convert."""
    if f.kind == "text":
        return s
    if f.kind == "whole":
        return F.when(s.rlike(_WHOLE_RE), s.try_cast("bigint"))
    if f.kind == "decimal":
        return F.when(s.rlike(_DECIMAL_RE), _round_decimal(s.try_cast("decimal(38,10)"), f))
    if f.kind == "date":
        return _to_date(s, CSV_DATE_FORMATS)
    raise ValueError(f.kind)


def _csv_ok(s: Column, value: Column, f: Field) -> Column:
    """Whether the text ``s`` is NULL, or converted to ``value`` and within the field's limit."""
    if f.kind == "text":
        return F.lit(True) if f.limit is None else s.isNull() | (F.length(s) <= f.limit)
    return s.isNull() | value.isNotNull()


def _first_failure(oks: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, ok in oks:
        test = ~ok
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def _is_blank(line: Column) -> Column:
    return F.length(F.trim(line)) == 0


def _key_is(name: str):
    """Predicate on a map entry: its key equals ``name`` ignoring case."""
    def test(entry: Column) -> Column:
        return F.lower(entry["key"]) == F.lit(name)
    return test


def _parse_json(lines: DataFrame, fields: list[Field]) -> DataFrame:
    """Parse in three projections, so each key lookup and type test runs once per line."""
    obj = F.try_variant_get(F.try_parse_json(F.col("line")), "$", "map<string,variant>")
    staged = lines.filter(~_is_blank(F.col("line"))).select(*LANDING_COLS, "line", obj.alias("__obj"))
    found = staged.select(*LANDING_COLS, "line", F.col("__obj").isNull().alias("__malformed"), *[
        F.try_element_at(F.filter(F.map_entries(F.col("__obj")), _key_is(f.name)), F.lit(1))["value"].alias(f"__v{i}")
        for i, f in enumerate(fields)])
    typed = found.select("*", *[F.schema_of_variant(F.col(f"__v{i}")).alias(f"__t{i}") for i in range(len(fields))])
    values, oks = [], []
    for i, f in enumerate(fields):
        value, ok = _json_convert(F.col(f"__v{i}"), F.col(f"__t{i}"), f)
        values.append(value.alias(f.name))
        oks.append((f.name, ok))
    reason = F.when(F.col("__malformed"), F.lit("malformed")).otherwise(_first_failure(oks))
    return typed.select(*LANDING_COLS, "line", *values, reason.alias("reject_reason"))


def _parse_csv(lines: DataFrame, fields: list[Field]) -> DataFrame:
    n = len(fields)
    schema = ", ".join(f"c{i} string" for i in range(n))
    # With multiLine, line breaks inside quotes stay as they are.
    parsed = F.from_csv(F.col("line"), schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true"})
    staged = (lines.filter((F.col("line_number") > 1) & ~_is_blank(F.col("line")))
              .withColumn("__row", parsed))
    # Texts, values and reason in three projections, so that each field is converted once per record.
    texts = staged.select(*LANDING_COLS, "line", *[
        F.when(~F.col("__row")[f"c{i}"].isin(*CSV_NULL_TOKENS), F.col("__row")[f"c{i}"]).alias(f"__s{i}") for i in range(n)])
    typed = texts.select("*", *[_csv_value(F.col(f"__s{i}"), f).alias(f.name) for i, f in enumerate(fields)])
    oks = [(f.name, _csv_ok(F.col(f"__s{i}"), F.col(f.name), f)) for i, f in enumerate(fields)]
    return typed.select(*LANDING_COLS, "line", *[f.name for f in fields], _first_failure(oks).alias("reject_reason"))


# ---------------------------------------------------------------------------------------

SOURCES = {
    "inventory": (lambda c: c.startswith(INVENTORY_PREFIX), INVENTORY_FIELDS, "json"),
    "store_locations": (lambda c: c == F.lit(STORES_FILE), STORE_FIELDS, "json"),
    "supplier_information": (lambda c: c == F.lit(SUPPLIERS_FILE), SUPPLIER_FIELDS, "csv"),
    "employee_records": (lambda c: c == F.lit(EMPLOYEES_FILE), EMPLOYEE_FIELDS, "csv"),
}


def _table_lines(table: str):
    """Predicate on a source file: it is the table's CSV file, or one of several in the table's folder."""
    def test(c: Column) -> Column:
        return (c == F.lit(f"landing/{table}.csv")) | c.startswith(f"landing/{table}/")
    return test


# CSV deliveries of the typed tables. They come as files only (see load_files).
TABLE_SOURCES = {table: (_table_lines(table), fields, "csv") for table, fields in TABLE_FIELDS.items()}


def parse_source(landing: DataFrame, table: str) -> DataFrame:
    """All non-header, non-blank lines of one source with typed values and reject reason."""
    selector, fields, fmt = (SOURCES | TABLE_SOURCES)[table]
    lines = landing.filter(selector(F.col("source_file")))
    return _parse_json(lines, fields) if fmt == "json" else _parse_csv(lines, fields)


def load_source(landing: DataFrame, table: str) -> DataFrame:
    """Accepted rows of one landing source: source_file, line_number and the typed columns."""
    fields = (SOURCES | TABLE_SOURCES)[table][1]
    parsed = parse_source(landing, table)
    return parsed.filter(F.col("reject_reason").isNull()).select(*LANDING_COLS, *[f.name for f in fields])


def inventory_json_load(landing: DataFrame) -> DataFrame:
    return load_source(landing, "inventory")


def store_json_load(landing: DataFrame) -> DataFrame:
    return load_source(landing, "store_locations")


def supplier_csv_load(landing: DataFrame) -> DataFrame:
    return load_source(landing, "supplier_information")


def employee_csv_load(landing: DataFrame) -> DataFrame:
    return load_source(landing, "employee_records")


def rejects(landing: DataFrame, table: str) -> DataFrame:
    """Lines of one source that its load skipped, with the reason."""
    parsed = parse_source(landing, table)
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        *LANDING_COLS, "line", F.col("reject_reason").alias("reason"))


def landing_rejects(landing: DataFrame) -> DataFrame:
    """Every rejected line of the four landing loads."""
    out = None
    for table in SOURCES:
        r = rejects(landing, table)
        out = r if out is None else out.unionByName(r)
    return out


def json_path_extract(landing: DataFrame) -> DataFrame:
    """Inventory load by exact, case-sensitive JSON paths, NULL where a value does not convert.

    Unlike :func:`inventory_json_load` nothing is rejected: each column is read from the
    top-level key with exactly its name, and a missing key, JSON null or a value that the
    load would reject gives NULL in that column only. Lines that are not JSON objects give
    no row.
    """
    lines = landing.filter(F.col("source_file").startswith(INVENTORY_PREFIX) & ~_is_blank(F.col("line")))
    staged = lines.select(*LANDING_COLS, F.try_parse_json(F.col("line")).alias("__doc")).filter(
        F.col("__doc").isNotNull() & F.schema_of_variant(F.col("__doc")).startswith("OBJECT"))
    found = staged.select(*LANDING_COLS, *[
        F.try_variant_get(F.col("__doc"), f"$.{f.name}", "variant").alias(f"__v{i}")
        for i, f in enumerate(INVENTORY_FIELDS)])
    typed = found.select("*", *[F.schema_of_variant(F.col(f"__v{i}")).alias(f"__t{i}")
                                for i in range(len(INVENTORY_FIELDS))])
    cols = []
    for i, f in enumerate(INVENTORY_FIELDS):
        value, ok = _json_convert(F.col(f"__v{i}"), F.col(f"__t{i}"), f)
        cols.append(F.when(ok, value).alias(f.name))
    return typed.select(*LANDING_COLS, *cols)


def read_landing_files(spark: SparkSession, path: str, folder: str = "landing") -> DataFrame:
    """Raw lines of the landing files under ``path``: (source_file, line_number, line).

    ``source_file`` is the file's path from the ``folder`` component on (for example
    ``landing/inventory/inventory-000.json``), which is how the loads above select their
    files. A large file is read in blocks by many tasks: the lines are counted per block
    first, and each line's number is its place in its block after all earlier blocks.
    """
    return _numbered_lines(spark.read.text(path, recursiveFileLookup=True), folder).select(*LANDING_COLS, "line")


def _odd_quotes(line: Column) -> Column:
    """1 if a line has an odd number of double quotes, so that it opens or closes a field with line breaks, else 0."""
    return F.pmod(F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit(""))), F.lit(2))


def _numbered_lines(text: DataFrame, folder: str) -> DataFrame:
    """Lines with their number in their file, and the lines with an odd number of quotes in their block and in earlier ones."""
    raw = text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    blocks = raw.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.sum(_odd_quotes(F.col("line"))).alias("odd"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("path", "block", F.regexp_extract("path", f"(/|^)({folder}/.*)$", 2).alias("source_file"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"),
                           F.col("odd").alias("odd_here"), F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("odd_before"))
    # One small row per block goes to every task, so that the lines themselves stay where they were read.
    return raw.join(F.broadcast(shifts), ["path", "block"]).select(
        "source_file", (F.col("at") + F.col("shift")).alias("line_number"), "line", "block", "odd_here", "odd_before")


def read_csv_records(spark: SparkSession, path: str, folder: str = "landing", table: str | None = None) -> DataFrame:
    """Records of CSV landing files, like :func:`read_landing_files`, but with line breaks inside quoted fields.

    A line break ends a record if an even number of quotes precedes it in the file. The quotes are counted
    per block first, so a large file is read by many tasks. Blocks without line breaks in fields are passed on
    as they are; in the others, only the lines of records with several lines are brought together.
    ``line_number`` is that of a record's first line. A quote that is never closed takes what follows in its
    file into its record. With ``table``, a CSV source, files of other names are left out.
    """
    text = spark.read.text(path, recursiveFileLookup=True, lineSep="\n")
    if table:  # other files are not opened
        text = text.filter(F.col("_metadata.file_path").contains(f"landing/{table}"))
    lines = _numbered_lines(text, folder)
    plain = (F.col("odd_here") == 0) & (F.col("odd_before") % 2 == 0)
    odd = _odd_quotes(F.col("line"))
    in_block = Window.partitionBy("source_file", "block").orderBy("line_number").rowsBetween(Window.unboundedPreceding, 0)
    # Odd lines up to this one: 2k - 1 from the line that opens the k-th such field on, and 2k on the line that closes it.
    counted = lines.filter(~plain).select(*LANDING_COLS, "line", odd.alias("odd"), (F.col("odd_before") + F.sum(odd).over(in_block)).alias("upto"))
    alone = (F.col("upto") % 2 == 0) & (F.col("odd") == 0)
    joined = counted.filter(~alone).groupBy("source_file", F.ceil(F.col("upto") / 2).alias("field")).agg(
        F.array_sort(F.collect_list(F.struct("line_number", "line"))).alias("lines"))
    whole = lines.filter(plain).select(*LANDING_COLS, "line").unionByName(
        counted.filter(alone).select(*LANDING_COLS, "line")).unionByName(joined.select(
            "source_file", F.col("lines")[0]["line_number"].alias("line_number"), F.array_join("lines.line", "\n").alias("line")))
    return whole.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def load_files(spark: SparkSession, path: str, table: str, folder: str = "landing") -> DataFrame:
    """Typed rows of one landing source read straight from its files under ``path``.

    ``table`` is any bronze table: ``inventory`` and ``store_locations`` come as JSON, the
    other nine as CSV, in ``<table>.csv`` or in several files in a folder ``<table>``, each
    with a header line. Rejected records are left out; :func:`rejects` returns them with their
    reason, from the same records.
    """
    if (SOURCES | TABLE_SOURCES)[table][2] == "json":
        return load_source(read_landing_files(spark, path, folder), table)
    return load_source(read_csv_records(spark, path, folder, table), table)
