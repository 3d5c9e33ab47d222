"""Column expressions for JSON documents stored as Spark variants."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.exact_json import MAX_DEPTH, MAX_KEY
from gridfall.functions.values import map_lookup

# Variants store numbers with an exponent, or with more than 38 digits, as doubles.
_LOSSY_NUMBER_PATTERN = (
    r"[0-9](?<![^-:,\[\s].)(?:[0-9.]{38}|[0-9.]*+[eE][-+]?[0-9]++\s*+[,\]}])"
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark rejects such documents by default.

    Spark reads the setting at execution time, so it is left enabled for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict_json(text: Column) -> Column:
    """Parse exactly one JSON value into a variant, returning null if invalid or too large.

    Spark's parser ignores trailing content after the first value. Wrapping the text in an array
    with its own hash as a trailing sentinel verifies that the entire input was consumed.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        sentinel_matches = F.try_variant_get(parsed, "$[1]", "string") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(parsed, "$[0]", "variant"))

    return F.transform(F.array(wrapped), unwrap)[0]


def exceeds_variant_limits(text: Column) -> Column:
    """Check whether parsing as a variant could lose numeric precision or exceed size limits.

    Never returns null. Only texts that are long or have many brackets are parsed for this check.
    """
    stripped = F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    size = F.octet_length(text)
    is_large = (size > MAX_KEY) | (size - F.octet_length(stripped) > MAX_DEPTH)
    return (
        text.rlike(_LOSSY_NUMBER_PATTERN)
        | (is_large & F.isnull(parse_strict_json(text)))
    ).eqNullSafe(True)


def extract_variant(document: Column | str, path: str) -> Column:
    """Extract the variant at a dotted path. JSON null is preserved; a missing key is SQL null."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def has_key(document: Column | str, key: str) -> Column:
    """Check whether the document is an object with this top-level key, regardless of its value."""
    return extract_variant(document, key).isNotNull()


def extract_as_text(document: Column | str, path: str) -> Column:
    """Extract a dotted path as text: strings unquoted, JSON null as null, other values as JSON."""
    return F.try_variant_get(document, f"$.{path}", "string")


def extract_string(document: Column | str, path: str) -> Column:
    """Return the value at a dotted path if it is a JSON string, otherwise null."""
    is_string = F.schema_of_variant(extract_variant(document, path)) == "STRING"
    return F.when(is_string, extract_as_text(document, path))


def members(document: Column) -> Column:
    """Cast a JSON object to `map<string, variant>`, returning null for non-objects."""
    return document.try_cast("map<string, variant>")


def format_sorted_keys(document: Column) -> Column:
    """Return an object's comma-separated keys in code point order, or null for non-objects."""
    return F.array_join(F.sort_array(F.map_keys(members(document))), ",")


def json_type(value: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    type_mapping = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(map_lookup(spark_type, type_mapping), F.lit("number"))
