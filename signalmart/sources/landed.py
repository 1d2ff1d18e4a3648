"""Landed files: parse raw lines of dropped files into typed rows.

The landing area holds files as raw lines (path, line number, text). Parsing
is positional, like the warehouse loader it replaces: line 1 is the header,
bad lines are skipped and the load continues, and every skipped line is kept
with the first reason it failed, so "loaded plus rejected" is every line.

One parser serves every kind of file: a kind is the list of its typed columns
in file order. All of it is built-in column expressions (split, regular
expressions, ``try_cast``), so it runs inside whole-stage code generation with
no Python per row, and each line is independent: no shuffle at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalmart import config, schemas

# Null tokens of the comma-separated export: empty, NULL, null and NaN.
CSV_NULLS = ("", "NULL", "null", "NaN")
# The tab-separated database dump writes only NULL for null.
TSV_NULLS = ("NULL",)

FIELDS = list(schemas.LOADED_PRICE_COLUMNS)
PRICE_FIELDS = FIELDS[2:6]
COUNT_FIELDS = FIELDS[6:]
OUTPUT_COLUMNS = ["file_path", "line_no", *FIELDS]

# The kinds of landed files, named like the table each one loads and the end of its path.
KINDS: dict[str, T.StructType] = {
    "market_data": T.StructType([schemas.MARKET_DATA[name] for name in FIELDS]),
    "expert_scores": schemas.EXPERT_SCORES,
    "stock_scores": schemas.STOCK_SCORES,
    "issuers": schemas.ISSUERS,
}

LENGTH_LIMITS = {
    "ticker": config.TICKER_MAX,
    "signal": config.SIGNAL_MAX,
    "source_signal": config.SOURCE_SIGNAL_MAX,
    "source_smart_money_label": config.SMART_MONEY_MAX,
    "company_name": config.COMPANY_NAME_MAX,
    "sector": config.SECTOR_MAX,
    "sub_sector": config.SECTOR_MAX,
}

# A comma-separated field: quoted (a doubled quote inside is one quote),
# unquoted and not starting with a quote, or empty. Repeats are possessive: they
# never step back, so the longest line needs no deeper stack than the shortest.
_CSV_FIELD = r'"(?:[^"]|"")*+"|[^,"][^,]*+|'
CSV_LINE = rf"^(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+$"
# On a well-formed line with a comma appended, each field is matched together
# with the comma that ends it, so every match consumes input.
CSV_FIELD_AND_COMMA = rf"({_CSV_FIELD}),"

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TRUE_WORDS = ("true", "yes")
FALSE_WORDS = ("false", "no")

FIELD_COUNT = "field_count"
NULL_KEY = "null_key"
TOO_LONG = "too_long"
BAD_VALUE = "bad_value"
REASONS = (FIELD_COUNT, NULL_KEY, TOO_LONG, BAD_VALUE)


def _lines(landed: DataFrame, suffix: str) -> DataFrame:
    """All lines of files whose path ends with ``suffix``; CR stripped into ``_text``."""
    return landed.where(F.col("file_path").endswith(suffix)).withColumn("_text", F.regexp_replace("line", "\r$", ""))


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _csv_fields(text: Column) -> tuple[Column, Column]:
    well_formed = text.rlike(CSV_LINE)
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(CSV_FIELD_AND_COMMA), 1)
    return F.transform(fields, _unquote), well_formed


def _tsv_fields(text: Column) -> tuple[Column, Column]:
    return F.split(text, "\t", -1), F.lit(True)


def _typed(raw: Column, kind: T.DataType) -> Column:
    """The field as its column's type, null where it does not parse or fit."""
    if isinstance(kind, T.DateType):
        return F.when(raw.rlike(ISO_DATE), F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).cast("date"))
    if isinstance(kind, T.DecimalType):
        decimals = rf"(\.[0-9]{{1,{kind.scale}}})?" if kind.scale else ""
        plain = rf"^-?0*[0-9]{{1,{kind.precision - kind.scale}}}{decimals}$"
        return F.when(raw.rlike(plain), raw.try_cast(kind))
    if isinstance(kind, T.BooleanType):
        word = F.lower(raw)
        return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))
    return raw


def _parse(lines: DataFrame, fields: Column, well_formed: Column, nulls: tuple[str, ...], columns: T.StructType) -> DataFrame:
    """Typed fields plus ``_reason``, the first failed check or null for a good line."""
    staged = lines.withColumn("_f", fields).withColumn("_ok_shape", well_formed & (F.size("_f") == len(columns)))

    def field(i: int) -> Column:
        raw = F.get("_f", F.lit(i))
        return F.when(F.col("_ok_shape") & ~raw.isin(*nulls), raw)

    staged = staged.select("*", *[field(i).alias(f"_{c.name}") for i, c in enumerate(columns)])
    typed = {c.name: _typed(F.col(f"_{c.name}"), c.dataType) for c in columns}

    def any_of(checks: list[Column]) -> Column:
        return reduce(lambda a, b: a | b, checks)

    keys = [c for c in ("ticker", "trade_date") if c in typed]
    too_long = [F.coalesce(F.length(f"_{c}") > n, F.lit(False)) for c, n in LENGTH_LIMITS.items() if c in typed]
    reason = (
        F.when(~F.col("_ok_shape"), F.lit(FIELD_COUNT))
        .when(any_of([F.col(f"_{c}").isNull() for c in keys]), F.lit(NULL_KEY))
        .when(any_of(too_long), F.lit(TOO_LONG))
        .when(any_of([F.col(f"_{c}").isNotNull() & value.isNull() for c, value in typed.items()]), F.lit(BAD_VALUE))
    )
    return staged.select("file_path", "line_no", "line", *[v.alias(c) for c, v in typed.items()], reason.alias("_reason"))


def _parsed_csv(landed: DataFrame, kind: str) -> DataFrame:
    """Every line of the kind's files, headers included."""
    return _parse(_lines(landed, f"{kind}.csv"), *_csv_fields(F.col("_text")), CSV_NULLS, KINDS[kind])


def _loaded(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("line_no") > 1) & F.col("_reason").isNull()).drop("line", "_reason")


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("line_no") > 1) & F.col("_reason").isNotNull()).select(
        "file_path", "line_no", "line", F.col("_reason").alias("reason")
    )


def parse_landed_csv(landed: DataFrame, kind: str = "market_data") -> DataFrame:
    """Typed rows from the landed comma-separated files of one kind; bad lines skipped."""
    return _loaded(_parsed_csv(landed, kind))


def landed_rejects(landed: DataFrame, kind: str = "market_data") -> DataFrame:
    """Every line the comma-separated load of one kind skips, with the first reason it failed."""
    return _rejected(_parsed_csv(landed, kind))


def all_rejects(landed: DataFrame) -> DataFrame:
    """The skipped lines of every kind."""
    return reduce(DataFrame.unionByName, [landed_rejects(landed, kind) for kind in KINDS])


def split_landed_csv(landed: DataFrame, kind: str = "market_data") -> DataFrame:
    """Loaded and rejected lines in one pass, with ``_reason`` null for loaded lines."""
    return _parsed_csv(landed, kind).where(F.col("line_no") > 1)


def load_report(landed: DataFrame) -> DataFrame:
    """Per landed file of a known kind: lines read, lines loaded, and lines skipped for each reason.

    A file that holds only a header, or of which nothing loads, has its row too.
    """
    lines = reduce(
        DataFrame.unionByName,
        [_parsed_csv(landed, kind).select("file_path", F.lit(kind).alias("table_name"), "line_no", "_reason") for kind in KINDS],
    )
    data = F.col("line_no") > 1
    return lines.groupBy("file_path", "table_name").agg(
        F.count_if(data).alias("lines_read"),
        F.count_if(data & F.col("_reason").isNull()).alias("lines_loaded"),
        *[F.count_if(data & (F.col("_reason") == reason)).alias(reason) for reason in REASONS],
    )


def _parsed_tsv(landed: DataFrame, suffix: str) -> DataFrame:
    return _parse(_lines(landed, suffix), *_tsv_fields(F.col("_text")), TSV_NULLS, KINDS["market_data"])


def parse_landed_tsv(landed: DataFrame, suffix: str = ".tsv") -> DataFrame:
    """Typed price rows from the landed tab-separated dump, where only NULL is null."""
    return _loaded(_parsed_tsv(landed, suffix))


def tsv_rejects(landed: DataFrame, suffix: str = ".tsv") -> DataFrame:
    """Lines of the tab-separated dump that its load skips, with the reason."""
    return _rejected(_parsed_tsv(landed, suffix))


def landing_manifest(landed: DataFrame, pattern: str = "%.csv") -> DataFrame:
    """Landed files whose path matches a LIKE pattern, ignoring case, with size and line count.

    A file's size is the UTF-8 length of its lines plus one line break each.
    """
    files = landed.where(F.col("file_path").ilike(pattern))
    return files.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + F.lit(1)).cast("bigint").alias("size_bytes"),
        F.count(F.lit(1)).alias("line_count"),
    )
