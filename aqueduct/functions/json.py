"""Strict parsing of metric readings from JSON text, and JSON encoding of rows.

A message is accepted only when it is UTF-8 text of one JSON object holding ``metricName``,
``timestamp``, ``host`` and ``region`` as JSON strings and ``value`` as a JSON number, each
present and non-null, names matched case-sensitively. Other fields are ignored. The text is
parsed once into a VARIANT, whose per-field type tells a quoted number or a null apart from a
proper value; everything stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.schemas import METRIC_FIELDS

_STRING_FIELDS = ["metricName", "timestamp", "host", "region"]
_NUMBER_TEXT = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _field_type(variant: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, f"$.{name}", "variant"))


def _parsed(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value and nothing more; null for any other text.

    Spark's parser stops after the first value. So the text is parsed as the first element of an array
    whose second is the text's own hash: whatever follows the value breaks the array or moves the hash.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = F.try_variant_get(both, "$[1]", "long") == mark
    return F.when(alone, F.variant_get(both, "$[0]", "variant"))


def with_metric_json(df: DataFrame, payload: str, keep: list) -> DataFrame:
    """``keep`` columns plus ``accepted`` and the five reading fields parsed from ``payload``.

    The VARIANT is produced by ``inline`` over a one-element array, so each payload is parsed
    once: Catalyst can neither copy the parse into filters pushed below it nor repeat it in
    every field expression. A field that a message repeats counts with its last value, for which the
    session's setting for repeated VARIANT keys is turned on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    binary = F.col(payload).cast("binary")
    staged = df.select(*keep, F.inline(F.array(F.struct(
        _parsed(binary.cast("string")).alias("_variant"),
        F.is_valid_utf8(binary).alias("_utf8")))))
    kept = [c for c in staged.columns if c not in ("_variant", "_utf8")]
    fields = metric_fields(F.col("_variant"), F.col("_utf8")).alias("_r")
    return staged.select(*kept, fields).select(*kept, "_r.*")


def metric_fields(variant: Column, valid_utf8: Column) -> Column:
    """``accepted`` and the five typed fields of a parsed message (null fields if rejected)."""
    checks = [valid_utf8, F.schema_of_variant(variant).startswith("OBJECT<")]
    checks += [_field_type(variant, name) == F.lit("STRING") for name in _STRING_FIELDS]
    checks.append(_field_type(variant, "value").rlike(_NUMBER_TYPES))
    accepted = F.lit(True)
    for check in checks:
        accepted = accepted & F.coalesce(check, F.lit(False))
    fields = {
        name: F.when(accepted, F.variant_get(variant, f"$.{name}",
                                             "double" if name == "value" else "string"))
        for name in METRIC_FIELDS
    }
    return F.struct(F.coalesce(accepted, F.lit(False)).alias("accepted"),
                    *[fields[name].alias(name) for name in METRIC_FIELDS])


def with_mended_json(df: DataFrame, payload: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``mended`` and the five reading fields, read more leniently from the text ``payload``.

    Field names match whatever their case, but each must occur exactly once, and the value may be a string
    that holds a JSON number and nothing else. A value too large for a double isn't mended, as JSON has no
    way to write it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(payload)
    staged = df.select(*keep, F.inline(F.array(F.struct(
        F.when(F.is_valid_utf8(text), _parsed(text)).alias("_variant"), F.json_object_keys(text).alias("_keys")))))
    variant, fields = F.col("_variant"), {}
    mended = F.schema_of_variant(variant).startswith("OBJECT<")
    for name in METRIC_FIELDS:
        wanted = F.lit(name.lower())
        same = F.filter("_keys", lambda key: F.lower(key) == wanted)
        path = F.when(F.size(same) == 1, F.concat(F.lit("$."), F.get(same, F.lit(0))))
        kind = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
        as_text = F.try_variant_get(variant, path, "string")
        if name == "value":
            number = F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(variant, path, "double")).when(
                (kind == "STRING") & as_text.rlike(_NUMBER_TEXT), as_text.try_cast("double"))
            fields[name] = F.when(F.abs(number) < float("inf"), number)
        else:
            fields[name] = F.when(kind == "STRING", as_text)
        mended = mended & fields[name].isNotNull()
    mended = F.coalesce(mended, F.lit(False))
    return staged.select(*keep, mended.alias("mended"), *[F.when(mended, fields[n]).alias(n) for n in METRIC_FIELDS])


def rows_to_json(df: DataFrame, column: str = "value") -> DataFrame:
    """One compact JSON object per row, in a single text column; null fields are left out."""
    return df.select(F.to_json(F.struct(*df.columns)).alias(column))
