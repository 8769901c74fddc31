"""Nested values written as text: compact JSON, or XML for XML consumers.

JSON is produced by Spark's ``to_json``: no white space, strings escaped as
JSON requires, non-ASCII characters written as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tags_to_json(tags: Column) -> Column:
    """A string map as a JSON object with keys in code-point order (UTF-8
    byte order); an empty map gives ``{}`` and NULL stays NULL."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(tags))))


def struct_to_json(c: Column) -> Column:
    """A struct as a JSON object of its fields in declared order, leaving out
    NULL fields; NULL stays NULL."""
    return F.to_json(c, {"ignoreNullFields": "true"})


def array_to_json(c: Column) -> Column:
    """An array as a JSON array in stored order; NULL stays NULL."""
    return F.to_json(c)


def array_to_xml(c: Column, item_tag: str = "Object", root_tag: str = "Objects") -> Column:
    """An array as XML text, one ``<item_tag>`` element per item inside a
    ``<root_tag>`` element; NULL stays NULL."""
    return F.when(c.isNotNull(), F.to_xml(F.struct(c.alias(item_tag)), {"rowTag": root_tag}))
