"""Parsing raw for-hire CSV lines with a declared schema and a quarantine.

The CSV files arrive as one row per physical line (``source_file``,
``line_number``, ``line``).  Parsing is a single projection of native string
functions, so it runs inside whole-stage code generation and scales with the
number of lines; nothing is inferred.  Each non-header line is either a typed
trip row or a quarantined line with the first rule it breaks.  The steps are
chained through one-element ``transform`` lambdas so each intermediate value
(split fields, cleaned fields, parsed times) is computed once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header line of the for-hire CSV files, field names in file order.
FHV_CSV_HEADER = ("dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,"
                  "DOlocationID,SR_Flag,Affiliated_base_number")
FHV_CSV_FIELDS = 7
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Field texts that stand for a missing value.
NULL_TOKENS = ["", "NA", "N/A"]

GOOD_COLUMNS = ["source_file", "line_number", "dispatching_base_num", "pickup_datetime",
                "dropoff_datetime", "pulocationid", "dolocationid", "sr_flag",
                "affiliated_base_number", "file_month"]
QUARANTINE_COLUMNS = ["source_file", "line_number", "line", "reason"]


def _clean(field: Column) -> Column:
    """A raw field trimmed, with surrounding double quotes removed; NULL tokens become NULL."""
    trimmed = F.trim(field)
    quoted = (F.length(trimmed) >= 2) & trimmed.startswith('"') & trimmed.endswith('"')
    unquoted = F.trim(F.when(quoted, trimmed.substr(F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed))
    return F.when(unquoted.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(unquoted)


def _is_integer(text: Column) -> Column:
    return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("bigint").isNotNull()


def _typed(fields: Column, count: Column) -> Column:
    """Typed candidates from the cleaned fields (each field read once)."""
    def get(i: int) -> Column:
        return F.get(fields, i)

    return F.struct(
        count.alias("n"), F.upper(get(0)).alias("base"),
        F.try_to_timestamp(get(1), F.lit(TIME_FORMAT)).alias("pickup"),
        get(2).alias("dropoff_text"), F.try_to_timestamp(get(2), F.lit(TIME_FORMAT)).alias("dropoff"),
        get(3).alias("pu"), get(4).alias("do"), get(5).alias("sr"), get(6).alias("affiliated"))


def _graded(p: Column) -> Column:
    """The record with the first rule it breaks (NULL when the line is good)."""
    reason = (F.when(p["n"] != FHV_CSV_FIELDS,
                     F.concat(F.lit("expected 7 fields, found "), p["n"].cast("string")))
              .when(p["base"].isNull() | ~p["base"].rlike(r"^B[0-9]{5}$"), F.lit("bad base number"))
              .when(p["pickup"].isNull(), F.lit("bad pickup time"))
              .when(p["dropoff_text"].isNotNull() & p["dropoff"].isNull(), F.lit("bad dropoff time"))
              .when(p["pu"].isNotNull() & ~_is_integer(p["pu"]), F.lit("bad pickup location"))
              .when(p["do"].isNotNull() & ~_is_integer(p["do"]), F.lit("bad dropoff location"))
              .when(p["sr"].isNotNull() & ~_is_integer(p["sr"]), F.lit("bad SR_Flag")))
    return F.struct(
        reason.alias("reason"), p["base"].alias("dispatching_base_num"), p["pickup"].alias("pickup_datetime"),
        p["dropoff"].alias("dropoff_datetime"), p["pu"].try_cast("bigint").alias("pulocationid"),
        p["do"].try_cast("bigint").alias("dolocationid"), p["sr"].try_cast("bigint").alias("sr_flag"),
        p["affiliated"].alias("affiliated_base_number"))


def _one(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once, however often ``fn`` refers to it."""
    return F.transform(F.array(value), fn).getItem(0)


def _text(line: Column) -> Column:
    """A line without the carriage return that ends the lines of some files."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def cleaned_fields(lines: DataFrame) -> DataFrame:
    """``source_file`` and the cleaned ``fields`` of every line; NULL for headers and lines of other than 7 fields."""
    def clean(text: Column) -> Column:
        data = (F.col("line_number") != 1) & (text != F.lit(FHV_CSV_HEADER))
        return _one(F.split(text, ",", -1), lambda raw: F.when(data & (F.size(raw) == FHV_CSV_FIELDS), F.transform(raw, _clean)))

    return lines.select("source_file", _one(_text(F.col("line")), clean).alias("fields"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields, a header flag and the reason it is bad (NULL if good).

    Each step is computed once per line: the text is split once, every field
    cleaned once, the times parsed once, and the rules graded on those values.
    """
    def parse(t: Column) -> Column:
        typed = _one(F.split(t, ",", -1),
                     lambda raw: _one(F.transform(raw, _clean), lambda f: _typed(f, F.size(raw))))
        graded = _one(typed, _graded)
        header = (F.col("line_number") == 1) | (t == F.lit(FHV_CSV_HEADER))
        return F.struct(header.alias("is_header"), graded.alias("g"))

    record = _one(_text(F.col("line")), parse)
    return (lines.select("source_file", "line_number", "line", record.alias("_r"))
            .select("source_file", "line_number", "line", "_r.is_header", "_r.g.*",
                    F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("file_month")))


def require_csv_names(lines: DataFrame) -> DataFrame:
    """Fail the job on a source name that does not end in ``.csv``."""
    name = F.col("source_file")
    checked = F.when(~name.endswith(".csv"),
                     F.raise_error(F.concat(F.lit("not a .csv source: "), name))).otherwise(name)
    return lines.withColumn("source_file", checked)


def good_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("is_header") & F.col("reason").isNull()).select(*GOOD_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("is_header") & F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def reject_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, header lines, good lines and quarantined lines."""
    good = ~F.col("is_header") & F.col("reason").isNull()
    counts = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_header").alias("header_lines"),
        F.count_if(good).alias("good_lines"))
    return counts.withColumn("bad_lines", F.col("lines") - F.col("header_lines") - F.col("good_lines"))
