"""Delivered JSON review lines: validation, parsing, rejects and audits.

Each line is parsed once, in the JVM, as a VARIANT. To tell "exactly one
JSON object" from an object followed by junk (which JSON readers stop
before), the line is wrapped as the first element of a two-element array
whose second element is a fixed marker: trailing text then breaks the array,
and the marker must come back intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import strip_ws, usable_identity

# The seven keys every raw review object must hold (values may be null).
REQUIRED_KEYS = ("hotel_url", "author", "date", "rating", "title", "text", "property_dict")

END_MARKER = "#end-of-line#"
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

OUTCOMES = ("malformed", "missing_key", "invalid_identity", "kept")


def _is_number(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(_NUMERIC_VARIANT)


def parse_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_obj`` (map of top-level values, NULL unless the line is exactly
    one JSON object), ``is_object`` and ``missing_keys``. Of a repeated key, the
    last value counts, so the session is set to accept such objects."""
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit(f',"{END_MARKER}"]')))
    arr = F.try_variant_get(wrapped, "$", "array<variant>")
    obj = F.when((F.size(arr) == 2) &
                 (F.try_variant_get(arr[1], "$", "string") == F.lit(END_MARKER)),
                 F.try_variant_get(arr[0], "$", "map<string,variant>"))
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    # As the element of an exploded array, the object is parsed once, however
    # many filters and columns use it.
    return feed.withColumn("_obj", F.explode_outer(F.array(obj))) \
        .withColumn("is_object", F.col("_obj").isNotNull()) \
        .withColumn("missing_keys", F.when(
            F.col("is_object"),
            F.array_sort(F.array_except(required, F.map_keys("_obj")))))


def _string(obj: Column, key: str) -> Column:
    return F.try_variant_get(F.element_at(obj, F.lit(key)), "$", "string")


def review_fields(obj: Column) -> list[Column]:
    """Typed raw review fields of a parsed object, strings untrimmed."""
    rating_v = F.element_at(obj, F.lit("rating"))
    pd_map = F.try_variant_get(F.element_at(obj, F.lit("property_dict")), "$", "map<string,variant>")
    numbers = F.map_filter(pd_map, lambda k, v: _is_number(v))
    return [
        _string(obj, "hotel_url").alias("hotel_url"),
        _string(obj, "author").alias("author"),
        _string(obj, "date").alias("date"),
        F.when(_is_number(rating_v), F.try_variant_get(rating_v, "$", "double")).alias("rating"),
        _string(obj, "title").alias("title"),
        _string(obj, "text").alias("text"),
        F.transform_values(numbers, lambda k, v: F.try_variant_get(v, "$", "double")).alias("property_dict"),
    ]


def classify(feed: DataFrame) -> DataFrame:
    """Parsed lines with their ingestion ``outcome`` and typed fields."""
    parsed = parse_lines(feed)
    fields = parsed.select("*", *review_fields(F.col("_obj")))
    hotel, author = strip_ws("hotel_url"), strip_ws("author")
    outcome = (F.when(~F.col("is_object"), "malformed")
               .when(F.size("missing_keys") > 0, "missing_key")
               .when(~usable_identity(author, hotel), "invalid_identity")
               .otherwise("kept"))
    return fields.withColumn("outcome", outcome)


def validate_reviews(feed: DataFrame) -> DataFrame:
    p = parse_lines(feed)
    return p.select("feed_id", "is_object", "missing_keys",
                    (F.col("is_object") & (F.size("missing_keys") == 0)).alias("valid"))


def read_reviews(feed: DataFrame) -> DataFrame:
    """Accepted lines (one object, all seven keys) as typed raw reviews."""
    p = parse_lines(feed).filter(F.col("is_object") & (F.size("missing_keys") == 0))
    return p.select("feed_id", *review_fields(F.col("_obj")))


def quarantine_rejects(feed: DataFrame) -> DataFrame:
    """Lines ingestion does not accept, with the reason and missing keys."""
    p = parse_lines(feed).filter(~F.col("is_object") | (F.size("missing_keys") > 0))
    return p.select(
        "feed_id", "file_name", "line_in_file",
        F.when(F.col("is_object"), "missing_key").otherwise("malformed").alias("reason"),
        F.coalesce("missing_keys", F.array().cast("array<string>")).alias("missing"),
        "line")


def count_records(feed: DataFrame) -> DataFrame:
    """Lines per delivered file plus a grand total row (file_name NULL)."""
    return feed.rollup("file_name").agg(F.count(F.lit(1)).alias("n_lines"))


def ingest_audit(feed: DataFrame) -> DataFrame:
    """Four rows, one per outcome, zero counts included."""
    c = classify(feed)
    sums = c.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).alias("n")) for o in OUTCOMES])))


def feed_file_audit(feed: DataFrame) -> DataFrame:
    c = classify(feed)
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES],
        F.min("arrived_at").alias("first_arrival"))


def monthly_feed_volume(feed: DataFrame) -> DataFrame:
    """(month, n_lines, n_kept, n_hotels) per calendar month of arrival in UTC,
    whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int"))
    kept = F.col("outcome") == "kept"
    return classify(feed).groupBy(F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(kept).alias("n_kept"),
        F.count_distinct(F.when(kept, strip_ws("hotel_url"))).alias("n_hotels"))


# Reference SQL (DuckDB) for the feed queries.
_KEYS_LIST = "[" + ", ".join(f"'{k}'" for k in REQUIRED_KEYS) + "]"
PARSED_FEED_SQL = f"""parsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM review_feed),
checked AS (
  SELECT *, CASE WHEN is_object THEN
      list_sort(list_filter({_KEYS_LIST}, lambda k: NOT list_contains(json_keys(line), k))) END AS missing_keys
  FROM parsed)"""

VALIDATE_REVIEWS_SQL = f"""WITH {PARSED_FEED_SQL}
SELECT feed_id, is_object, missing_keys, is_object AND len(missing_keys) = 0 AS valid FROM checked"""

_WS = r"[\x{09}-\x{0D}\x{85}\p{Z}]"
FEED_OUTCOME_SQL = f"""{PARSED_FEED_SQL},
typed AS (
  SELECT *,
    CASE WHEN is_object AND len(missing_keys) = 0 THEN regexp_replace(json_extract_string(line, '$.hotel_url'), '^{_WS}+|{_WS}+$', '', 'g') END AS h,
    CASE WHEN is_object AND len(missing_keys) = 0 THEN regexp_replace(json_extract_string(line, '$.author'), '^{_WS}+|{_WS}+$', '', 'g') END AS a
  FROM checked),
outcomes AS (
  SELECT *, CASE WHEN NOT is_object THEN 'malformed'
                 WHEN len(missing_keys) > 0 THEN 'missing_key'
                 WHEN a IS NULL OR a IN ('', '/undefined', 'null') OR h IS NULL OR h = '' THEN 'invalid_identity'
                 ELSE 'kept' END AS outcome
  FROM typed)"""

READ_REVIEWS_SQL = f"""WITH {PARSED_FEED_SQL}
SELECT feed_id,
  json_extract_string(line, '$.hotel_url') AS hotel_url,
  json_extract_string(line, '$.author') AS author,
  json_extract_string(line, '$.date') AS date,
  CASE WHEN json_type(line, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN json_extract(line, '$.rating')::DOUBLE END AS rating,
  json_extract_string(line, '$.title') AS title,
  json_extract_string(line, '$.text') AS text,
  CASE WHEN json_type(line, '$.property_dict') = 'OBJECT' THEN
    map_from_entries(list_transform(
      list_filter(json_keys(json_extract(line, '$.property_dict')),
                  lambda k: json_type(json_extract(line, '$.property_dict'), '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')),
      lambda k: {{'key': k, 'value': json_extract(json_extract(line, '$.property_dict'), '$."' || k || '"')::DOUBLE}}))
  END AS property_dict
FROM checked WHERE is_object AND len(missing_keys) = 0"""

QUARANTINE_REJECTS_SQL = f"""WITH {PARSED_FEED_SQL}
SELECT feed_id, file_name, line_in_file,
  CASE WHEN is_object THEN 'missing_key' ELSE 'malformed' END AS reason,
  coalesce(missing_keys, []::VARCHAR[]) AS missing, line
FROM checked WHERE NOT is_object OR len(missing_keys) > 0"""

COUNT_RECORDS_SQL = """SELECT file_name, count(*) AS n_lines FROM review_feed GROUP BY ROLLUP (file_name)"""

INGEST_AUDIT_SQL = f"""WITH {FEED_OUTCOME_SQL}
SELECT o.outcome, count(x.outcome) AS n
FROM (VALUES ('malformed'), ('missing_key'), ('invalid_identity'), ('kept')) o(outcome)
LEFT JOIN outcomes x ON x.outcome = o.outcome GROUP BY o.outcome"""

FEED_FILE_AUDIT_SQL = f"""WITH {FEED_OUTCOME_SQL}
SELECT file_name, count(*) AS n_lines,
  count(*) FILTER (WHERE outcome = 'malformed') AS malformed,
  count(*) FILTER (WHERE outcome = 'missing_key') AS missing_key,
  count(*) FILTER (WHERE outcome = 'invalid_identity') AS invalid_identity,
  count(*) FILTER (WHERE outcome = 'kept') AS kept,
  min(arrived_at) AS first_arrival
FROM outcomes GROUP BY file_name"""

MONTHLY_FEED_VOLUME_SQL = f"""WITH {FEED_OUTCOME_SQL}
SELECT date_trunc('month', arrived_at)::DATE AS month, count(*) AS n_lines,
  count(*) FILTER (WHERE outcome = 'kept') AS n_kept,
  count(DISTINCT h) FILTER (WHERE outcome = 'kept') AS n_hotels
FROM outcomes GROUP BY 1"""
