"""Drafts of one document type from documents of another, by the fields that both have."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Mapping(NamedTuple):
    """How drafts of ``target`` follow from ``source`` documents.

    Fields of the same name are copied, unless ``excluded``; ``renamed`` maps source fields to
    target fields of another name. A document's own ``name`` is only copied under a new name.
    """

    source: str
    target: str
    renamed: dict[str, str]
    excluded: frozenset[str] = frozenset()


def map_fields(documents: DataFrame, mapping: Mapping, target_fields: tuple[str, ...]) -> DataFrame:
    """One draft per document: ``target_table``, ``source_table``, ``source_name`` and the target's fields that it can fill."""
    sources = {new: old for old, new in mapping.renamed.items()}
    same = set(documents.columns) - mapping.excluded - {"name"}
    sources |= {field: field for field in target_fields if field in same and field not in sources}
    return documents.select(
        F.lit(mapping.target).alias("target_table"), F.lit(mapping.source).alias("source_table"), F.col("name").alias("source_name"),
        *(F.col(sources[field]).alias(field) for field in target_fields if field in sources))
