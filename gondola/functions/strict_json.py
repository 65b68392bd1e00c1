"""Parse strict (RFC 8259) JSON into Spark variants.

``from_json`` accepts single quotes and trailing text, and coerces numbers to strings for string fields. Scraped files
and model responses need strict parsing: malformed input must be detected and every value must keep its JSON type.

Every variant can be cast to a string, but only a JSON string can be cast to bytes. Functions that extract only strings
therefore cast to ``binary`` first.
"""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    btrim,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    log2,
    map_values,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sequence,
    substring,
    substring_index,
    to_json,
    transform,
    transform_values,
    translate,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from gondola.functions.evaluation import let
from gondola.session import ALLOW_DUPLICATE_KEYS_SETTING

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_WHITESPACE = " \t\r\n"
# Matches up to and including the next comma that is not inside a string or a flat object.
_UP_TO_COMMA = (
    rf'(?s)\G(?:[^",{{]++|{_STRING}|\{{(?:[^"{{}}\[\]]++|{_STRING})*+\}}|\{{)*+,'
)
_BEFORE_COMMA = rf"(?s)\A[{_WHITESPACE}]*+(.*[^{_WHITESPACE}])?[{_WHITESPACE}]*+,\z"
_FIELD_NAME = rf"(?s)\A\s*+({_STRING})\s*+:"
# Values a variant may not represent losslessly: exponents, very long numbers and unpaired surrogates.
_LOSSY_VALUE_PATTERN = r"\d[eE]|[\d.]{38}|\\u[dD][89a-fA-F]"
# Captures the next number or boolean outside a string (group 2) and the text before it (group 1).
_NEXT_SCALAR = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\dtf-]++)*+)(-?\d[\d.eE+-]*+|true|false)'


def parse(spark: SparkSession, text: Column) -> Column:
    """Parse the text into a variant, returning null unless it is exactly one JSON value.

    Duplicate keys keep their last value, which requires a session set up with ``session.configure``.
    """
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) != "true":
        raise ValueError("Call gondola.session.configure(spark) before parsing JSON.")
    # The variant parser stops after the first value, so append a sentinel to detect trailing content.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    sentinel_matches = try_variant_get(wrapped, "$[1]", "long") == sentinel
    return when(
        _is_enclosed(text, "{", "}") | _is_enclosed(text, "[", "]") | sentinel_matches,
        try_parse_json(text),
    )


def parse_array(spark: SparkSession, text: Column) -> Column:
    """Like ``parse``, but return null for any value other than an array."""
    return when(text.rlike(r"\A\s*+\["), parse(spark, text))


def quote_scalars(text: Column) -> Column:
    """Quote the numbers and booleans in valid JSON text to preserve their formatting, such as ``1.50``."""
    return regexp_replace(text, _NEXT_SCALAR, '$1"$2"')


def split_members(text: Column, opening: str, closing: str) -> Column:
    """Split an array or object on its top-level commas. Return null if its quotes or brackets are unbalanced.

    No variant is built, so the variant size limit does not apply. The caller must validate each member as JSON.
    """

    def compute_depth_delta(fragment: Column) -> Column:
        brackets = regexp_replace(fragment, rf'(?s)(?:{_STRING}|[^"{{}}\[\]]++)++', "")
        return let(
            brackets,
            lambda chars: length(chars) - 2 * length(translate(chars, "{[", "")),
        )

    def merge_fragments(fragments: Column) -> Column:
        def extract_member(end_offsets: Column, end: Column, index: Column) -> Column:
            start = zeroifnull(get(end_offsets, index - 1))
            return regexp_extract(
                array_join(F.slice(fragments, start + 1, end - start), ""),
                _BEFORE_COMMA,
                1,
            )

        def extract_if_balanced(end_offsets: Column) -> Column:
            is_balanced = array_max(end_offsets) == F.size(fragments)
            return when(
                is_balanced,
                transform(
                    end_offsets, lambda end, i: extract_member(end_offsets, end, i)
                ),
            )

        depths = _prefix_sums(
            transform(fragments, compute_depth_delta), F.size(fragments)
        )
        return let(
            array_compact(transform(depths, lambda depth, i: when(depth == 0, i + 1))),
            extract_if_balanced,
        )

    def split_body(body: Column) -> Column:
        def merge_if_complete(fragments: Column) -> Column:
            matched_bytes = aggregate(
                fragments, lit(0), lambda acc, fragment: acc + octet_length(fragment)
            )
            return when(matched_bytes > octet_length(body), merge_fragments(fragments))

        fragments = regexp_extract_all(concat(body, lit(",")), lit(_UP_TO_COMMA), 0)
        return when(~body.rlike(f"[^{_WHITESPACE}]"), array()).otherwise(
            let(fragments, merge_if_complete)
        )

    enclosed_pattern = rf"(?s)\A[{_WHITESPACE}]*+{re.escape(opening)}(.*){re.escape(closing)}[{_WHITESPACE}]*+\z"
    return when(
        text.rlike(enclosed_pattern),
        let(regexp_extract(text, enclosed_pattern, 1), split_body),
    )


def fields_as_json(text: Column, selected_fields: Column) -> Column:
    """Losslessly serialize to JSON each of the ``selected_fields`` of the object parsed from ``text``.

    If variant parsing may have rounded a number or replaced a character, the raw value from ``text`` is used.
    """

    def get_raw_value(raw_members: Column, name: Column) -> Column:
        matches = F.filter(
            raw_members,
            lambda member: string(
                try_parse_json(regexp_extract(member, _FIELD_NAME, 1))
            )
            == name,
        )
        return btrim(
            regexp_replace(try_element_at(matches, lit(-1)), _FIELD_NAME, ""),
            lit(_WHITESPACE),
        )

    return let(
        when(text.rlike(_LOSSY_VALUE_PATTERN), split_members(text, "{", "}")),
        lambda raw_members: transform_values(
            selected_fields,
            lambda name, v: coalesce(get_raw_value(raw_members, name), to_json(v)),
        ),
    )


def build_json_object(json_by_field: Column) -> Column:
    """Build a JSON object string from a map of field names to JSON-encoded values."""
    members = transform_values(
        json_by_field,
        lambda name, text: concat_ws(":", to_json(name.cast("variant")), text),
    )
    return concat(lit("{"), array_join(map_values(members), ","), lit("}"))


def fields(value: Column) -> Column:
    """Return a JSON object as a map keyed by exact field name, or null for any other value."""
    return value.try_cast("map<string,variant>")


def string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other value."""
    return value.try_cast("binary").cast("string")


def string_fields(value: Column) -> Column:
    """Like ``fields``, but decode string values and map all others to null. Several times faster."""
    return value.try_cast("map<string,binary>").cast("map<string,string>")


def string_fields_of_elements(value: Column) -> Column:
    """Return the ``string_fields`` of each element of a JSON array, or null for any other value."""
    return value.try_cast("array<map<string,binary>>").cast("array<map<string,string>>")


def field_as(value: Column, name: str, data_type: DataType) -> Column:
    """Extract a JSON object field using Spark's lenient casts. Non-string values cast to string yield their JSON text."""
    return value.try_cast(StructType().add(name, data_type))[name]


def kind(value: Column) -> Column:
    """Return the value's type: null, string, boolean, long (no fraction, fits 64 bits), double, struct or array."""
    type_by_prefix = expr(
        "map('VOID', 'null', 'BOOL', 'boolean', 'BIGI', 'long', 'DECI', 'double', 'DOUB', 'double',"
        " 'OBJE', 'struct', 'ARRA', 'array')"
    )
    non_string_type = type_by_prefix[substring(schema_of_variant(value), 1, 4)]
    return when(string(value).isNotNull(), "string").otherwise(non_string_type)


def _is_enclosed(text: Column, opening: str, closing: str) -> Column:
    """Check that the text starts with ``opening`` and ends at its first ``closing``, ruling out trailing content."""
    before_closing = substring_index(text, closing, 1)
    return text.startswith(opening) & (
        octet_length(before_closing) == octet_length(text) - 1
    )


def _prefix_sums(numbers: Column, size: Column) -> Column:
    """Compute the inclusive prefix sums of ``size`` numbers, doubling the stride on each pass (Hillis-Steele scan)."""
    strides = transform(
        sequence(lit(0), log2(size).cast("int")),
        lambda power: F.pow(2, power).cast("int"),
    )
    return aggregate(
        strides,
        numbers,
        lambda acc, stride: transform(
            acc, lambda x, i: x + zeroifnull(get(acc, i - stride))
        ),
    )
