"""JSON codecs for rating and summary records.

Decoding parses each value once into a Spark VARIANT, which keeps the JSON
type of every field.  That matters here: a movie id of ``3`` and ``"3"`` are
both accepted, while ``1.9`` is not, and a rating of ``"NaN"`` is a valid
number sent as text.  Field names are case-sensitive and unknown fields are
ignored.  Everything stays inside the JVM, so decoding is a plain projection
that runs in whole-stage code generation next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.wire_time import epoch_millis_to_timestamp, wire_time_of, wire_time_parts

# Reasons a rating record is set aside, in the order they are tested.
BAD_REASONS = ("null_value", "empty", "not_object", "bad_movie_id", "bad_rating", "bad_time")

# Largest epoch-millisecond value a timestamp can hold.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775

_INTEGER_TEXT = r"^-?[0-9]+\z"
_BLANK = r"^\s*\z"
# Java number suffixes and hexadecimal numbers, which a cast would accept.
_JAVA_NUMBER = r"[0-9.][dDfF]\s*\z|0[xX]"
_ONE_OBJECT = r"(?s)^\s*\{.*\}\s*\z"
_TWELVE_HOUR = r" (0?[1-9]|1[0-2]):"


def json_type(doc: Column, field: str) -> Column:
    """JSON type name of ``field`` in a parsed document.

    Null when the field is absent, ``VOID`` for a JSON null, ``BIGINT`` for
    an integer, ``DECIMAL(p,s)`` or ``DOUBLE`` for other numbers, ``STRING``,
    ``BOOLEAN``, ``OBJECT<...>`` or ``ARRAY<...>``.
    """
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{field}", "variant"))


def _is_absent(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def parse_whole(text: Column) -> Column:
    """Parse JSON text into a VARIANT array of the value and a mark; see ``is_whole``.

    The parser ignores text after a complete value.  Here that text would
    stand before the mark, which is a hash of the text, so it can't be forged.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_whole(doc: Column, text: Column) -> Column:
    """Whether ``parse_whole`` found exactly one JSON object in ``text``."""
    mark = F.try_variant_get(doc, "$[1]", "bigint")
    return F.coalesce(text.rlike(_ONE_OBJECT) & (mark == F.xxhash64(text)), F.lit(False))


def decode_rating_values(df: DataFrame, text: str = "raw_value") -> DataFrame:
    """Add the typed rating fields and ``reason`` (null if good) to ``df``.

    ``text`` names the record value as a string column (null when the value
    is null); ``twelve_hour`` tells whether the time was text with an
    hour from 1 to 12, which may stand for morning or afternoon.  The decode is staged as successive projections -- parse,
    extract the three fields, type them, convert, classify -- so every
    expensive step (JSON parse, field extraction, type inspection, regular
    expressions) runs once per record.  Spark keeps the stages apart because
    each stage's outputs are used more than once by the next.

    A field named twice takes its last value, which is a setting of the
    session that this function switches on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    t = F.col(text)
    parsed = df.withColumn("__doc", parse_whole(t))
    doc = F.col("__doc")
    fields = parsed.select(
        "*",
        F.try_variant_get(doc, "$[0].movieId", "variant").alias("__id"),
        F.try_variant_get(doc, "$[0].rating", "variant").alias("__r"),
        F.try_variant_get(doc, "$[0].time", "variant").alias("__t"),
        F.try_variant_get(doc, "$[0].movie", "string").alias("movie"),
        is_whole(doc, t).alias("__object"),
    ).drop("__doc")
    typed = fields.select(
        "*",
        F.schema_of_variant(F.col("__id")).alias("__id_type"),
        F.schema_of_variant(F.col("__r")).alias("__r_type"),
        F.schema_of_variant(F.col("__t")).alias("__t_type"),
        F.try_variant_get(F.col("__id"), "$", "string").alias("__id_text"),
        F.try_variant_get(F.col("__r"), "$", "string").alias("__r_text"),
        F.try_variant_get(F.col("__t"), "$", "string").alias("__t_text"),
        F.try_variant_get(F.col("__t"), "$", "double").alias("__t_number"),
    ).withColumn("__t_parts", wire_time_parts(F.col("__t_text")))
    id_type, r_type, t_type = F.col("__id_type"), F.col("__r_type"), F.col("__t_type")
    id_text, r_text, t_text = F.col("__id_text"), F.col("__r_text"), F.col("__t_text")
    t_number = F.col("__t_number")
    converted = typed.select(
        "*",
        F.when(id_type == "BIGINT", F.try_variant_get(F.col("__id"), "$", "bigint"))
        .when((id_type == "STRING") & id_text.rlike(_INTEGER_TEXT), id_text.try_cast("bigint"))
        .alias("movie_id"),
        F.when(_is_number(r_type), F.try_variant_get(F.col("__r"), "$", "double"))
        .when((r_type == "STRING") & ~r_text.rlike(_JAVA_NUMBER), r_text.try_cast("double"))
        .alias("rating"),
        F.when(_is_number(t_type) & (F.abs(t_number) <= _MAX_EPOCH_MILLIS),
               epoch_millis_to_timestamp(F.floor(t_number)))
        .when(t_type == "STRING", wire_time_of(F.col("__t_parts")))
        .alias("time"),
        F.coalesce((t_type == "STRING") & t_text.rlike(_TWELVE_HOUR), F.lit(False)).alias("twelve_hour"),
    )
    reason = (F.when(t.isNull(), F.lit("null_value"))
              .when(t.rlike(_BLANK), F.lit("empty"))
              .when(~F.col("__object"), F.lit("not_object"))
              .when(~(_is_absent(id_type) | F.col("movie_id").isNotNull()), F.lit("bad_movie_id"))
              .when(~(_is_absent(r_type) | F.col("rating").isNotNull()), F.lit("bad_rating"))
              .when(~(_is_absent(t_type) | F.col("time").isNotNull()), F.lit("bad_time")))
    return converted.withColumn("reason", reason).drop(
        "__id", "__r", "__t", "__object", "__id_type", "__r_type", "__t_type",
        "__id_text", "__r_text", "__t_text", "__t_number", "__t_parts")


def summary_fields(doc: Column, value: Column) -> dict[str, Column]:
    """Typed summary fields and a status: ``ok``, ``bad`` or ``null_value``.

    ``doc`` is the parsed object, null if ``value`` is not one JSON object.
    A value is ``ok`` when it is one JSON object whose count is a whole number
    and whose sum and average are numbers (``"NaN"`` and other numeric text
    are accepted, as the exporter writes NaN as text).
    """
    c_type = json_type(doc, "count")
    number = F.try_variant_get(doc, "$.count", "double")
    count = F.when(_is_number(c_type) & (number == F.floor(number)), F.try_variant_get(doc, "$.count", "bigint"))

    def real(field: str) -> Column:
        t = json_type(doc, field)
        return F.when(_is_number(t), F.try_variant_get(doc, f"$.{field}", "double")) \
            .when(t == "STRING", F.try_variant_get(doc, f"$.{field}", "string").try_cast("double"))

    total, average = real("sum"), real("average")
    ok = doc.isNotNull() & count.isNotNull() & total.isNotNull() & average.isNotNull()
    status = F.when(value.isNull(), F.lit("null_value")).when(ok, F.lit("ok")).otherwise(F.lit("bad"))

    def keep(c: Column) -> Column:
        return F.when(status == "ok", c)

    return {
        "status": status,
        "movie_id": keep(F.try_variant_get(doc, "$.movieId", "bigint")),
        "rating_count": keep(count),
        "rating_sum": keep(total),
        "rating_avg": keep(average),
        "movie_name": keep(F.try_variant_get(doc, "$.movieName", "string")),
    }


def _json_bytes(fields: dict[str, Column]) -> Column:
    struct = F.struct(*[c.alias(name) for name, c in fields.items()])
    return F.encode(F.to_json(struct, {"ignoreNullFields": "false"}), "UTF-8")


def summary_record_value(movie_id: Column, count: Column, total: Column,
                         average: Column, name: Column) -> Column:
    """UTF-8 JSON bytes of a summary; nulls written as null, NaN as "NaN"."""
    return _json_bytes({"movieId": movie_id, "count": count, "sum": total,
                        "average": average, "movieName": name})


def rating_record_value(movie_id: Column, rating: Column, movie: Column,
                        time: Column) -> Column:
    """UTF-8 JSON bytes of a rating, its time as text or a number; nulls written as null, NaN as "NaN"."""
    return _json_bytes({"movieId": movie_id, "rating": rating, "movie": movie,
                        "time": time})
