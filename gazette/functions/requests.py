"""Decoding of query parameters and JSON bodies of logged requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazette.functions.text import strip_space

# An optional sign followed by ASCII digits.
ID_PATTERN = r"^[+-]?[0-9]+$"


def has_param(params: Column, name: str) -> Column:
    """The map holds key ``name`` (exact case), whatever its value; NULL map holds none."""
    return F.coalesce(F.map_contains_key(params, F.lit(name)), F.lit(False))


def article_id_param(params: Column) -> Column:
    """``params['id']`` trimmed, as BIGINT when it is a signed ASCII integer in range."""
    raw = strip_space(F.element_at(params, F.lit("id")))
    return F.when(raw.rlike(ID_PATTERN), raw.try_cast("bigint"))


def body_content(body: Column) -> Column:
    """The string under key ``contenu`` of a JSON-object body, else NULL.

    Malformed JSON, repeated keys (rejected by ``parse_json``), a missing key
    or a non-string value (null, number, object) all give NULL.
    """
    doc = F.try_parse_json(body)
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    value_type = F.schema_of_variant(F.try_variant_get(doc, "$.contenu", "variant"))
    return F.when(is_object & (value_type == "STRING"), F.try_variant_get(doc, "$.contenu", "string"))


def vote_from_flags(has_like: Column, has_dislike: Column) -> Column:
    """1 for a lone ``like`` flag, -1 for a lone ``dislike``, NULL for both or neither."""
    return F.when(has_like & ~has_dislike, F.lit(1)).when(~has_like & has_dislike, F.lit(-1)).cast("int")
