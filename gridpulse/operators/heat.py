"""Heat-map rendering: one line of map-rectangle text per cell.

A fragment is a one-line JSON object a web map can turn into a rectangle: red
fill and stroke, stroke opacity 0.8, weight 1, the layer's fill opacity and
the cell's bounds. Numbers are written with fixed decimals, so a fragment is
byte-stable for equal inputs. Cell bounds are exact binary fractions with at
most 13 decimals, so 13 decimals write them exactly and no rounding rule can
change a digit; opacity gets 12. Callers may pass their own template with the
same five ``%`` fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAGMENT_TEMPLATE = (
    '{"shape":"rectangle","strokeColor":"#FF0000","strokeOpacity":0.8,"strokeWeight":1,'
    '"fillColor":"#FF0000","fillOpacity":%.12f,'
    '"bounds":{"north":%.13f,"south":%.13f,"east":%.13f,"west":%.13f}}'
)


def with_fragment(layer: DataFrame, template: str = FRAGMENT_TEMPLATE) -> DataFrame:
    """Add ``fragment``: the template filled with opacity, north, south, east and west."""
    if "\n" in template:
        raise ValueError("a fragment template must be a single line")
    text = F.format_string(template, "opacity", "north", "south", "east", "west")
    return layer.withColumn("fragment", text)


def heat_fragments(layer: DataFrame, template: str = FRAGMENT_TEMPLATE) -> DataFrame:
    return with_fragment(layer, template).select("cell", "fragment")
