"""Parse JSON text as a whole."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column | str) -> Column:
    """The text's JSON value as a Variant; null unless the text is exactly one value.

    The parser stops after the first value and ignores what follows. Inside brackets
    and inside an object, anything but one whole value breaks one of the two.
    """
    text = F.col(text) if isinstance(text, str) else text
    inside = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    return F.when(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull(), inside)
