"""Parse semi-structured JSON documents about people into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from lakeferry.functions import json_values as J
from lakeferry.operators.json_shred import JsonField, outer_apply, shred
from lakeferry.sources.scratch import materialize
from lakeferry.sources.store import Append, Change, Replace, TableStore

PEOPLE = "people"
SKILLS = "people_skills"
OVERLONG = "overlong_values"
QUARANTINE = "quarantined_elements"

_ID = JsonField("id", "$.id", J.as_int, strict=True)
PERSON_FIELDS = (
    _ID,
    JsonField("first_name", "$.info.name"),
    JsonField("last_name", "$.info.surname"),
    JsonField("age", "$.age", J.as_int),
    JsonField("date_of_birth", "$.dob", J.as_timestamp),
    JsonField("skills", "$.info.skills", J.as_text_array),
)
DETAILS = ("first_name", "last_name", "age", "date_of_birth")

# For reports that only consider strings: numeric and boolean names and skills are parsed as null.
STRING_FIELDS = (
    _ID,
    JsonField("first_name", "$.info.name", J.as_string),
    JsonField("last_name", "$.info.surname", J.as_string),
    JsonField("skills", "$.info.skills", J.as_string_array),
)

# Column lengths declared in the SQL database, which silently truncates longer values.
NAME_LENGTH, SKILL_LENGTH = 50, 8


def shred_people(
    documents: DataFrame, fields: Sequence[JsonField] = PERSON_FIELDS
) -> DataFrame:
    """Return a row per element of the distinct ``documents``, typed or with a reject ``reason``."""
    return shred(documents, "doc", fields, position="person_no")


def accepted(elements: DataFrame) -> DataFrame:
    """Return the elements that are person records with a valid id."""
    return elements.filter(col("reason").isNull())


def rejected(elements: DataFrame) -> DataFrame:
    """Return the malformed documents and invalid elements, with their JSON text."""
    invalid = elements.filter(col("reason").isNotNull())
    return invalid.select("doc_id", "person_no", "reason", "json_text")


def skill_rows(elements: DataFrame) -> DataFrame:
    """Return one row per person and skill. People without skills are kept with ``skill_no`` 0."""
    exploded = outer_apply(accepted(elements), "skills", "skill_no", "skill")
    return exploded.select("doc_id", "person_no", "skill_no", "id", *DETAILS, "skill")


def overlong_values(elements: DataFrame) -> DataFrame:
    """Return one row per name or skill that exceeds its declared length."""
    texts = concat(array("first_name", "last_name"), coalesce("skills", array()))
    values = elements.select(
        "doc_id", "person_no", posexplode(texts).alias("place", "text")
    )
    pos, length = col("place"), F.length("text")
    field_name = (
        when(pos == 0, "first_name").when(pos == 1, "last_name").otherwise("skill")
    )
    max_length = when(field_name == "skill", SKILL_LENGTH).otherwise(NAME_LENGTH)
    return values.filter(length > max_length).select(
        "doc_id",
        "person_no",
        field_name.alias("field_name"),
        greatest(pos - 1, lit(0)).alias("skill_no"),
        col("text").alias("field_value"),
        length.alias("field_length"),
    )


def _get_unprocessed_documents(
    store: TableStore, documents: DataFrame, table: str
) -> tuple[DataFrame, dict]:
    """Return distinct documents not yet loaded into ``table`` and a change marking them loaded."""
    tracking_table = f"{table}_documents"
    processed_ids = store.read_or_empty(tracking_table, "doc_id bigint")
    unprocessed = documents.distinct().join(processed_ids, "doc_id", "left_anti")
    new_ids = (
        documents.select("doc_id").distinct().join(processed_ids, "doc_id", "left_anti")
    )
    return unprocessed, {tracking_table: Append(new_ids)}


def append_skills(store: TableStore, documents: DataFrame) -> dict[str, Change]:
    """Return changes that append the skills, rejects and overlong values of new documents."""
    unprocessed, tracking_changes = _get_unprocessed_documents(store, documents, SKILLS)
    elements = materialize(shred_people(unprocessed.select("doc_id", "doc")), "people")
    return {
        SKILLS: Append(skill_rows(elements)),
        QUARANTINE: Append(rejected(elements)),
        OVERLONG: Append(overlong_values(elements)),
        **tracking_changes,
    }


def merge_people(store: TableStore, documents: DataFrame) -> dict[str, Change]:
    """Return changes that upsert the records of new documents into the people table.

    Each row stores the ordering columns of its source record, so a late-arriving document counts
    towards ``entry_count`` without overwriting newer data.
    """
    unprocessed, tracking_changes = _get_unprocessed_documents(store, documents, PEOPLE)
    order_cols = ["received_at", "doc_id", "person_no"]
    updates = accepted(shred_people(unprocessed)).select(
        "id", *order_cols, *DETAILS, lit(1).cast("bigint").alias("entry_count")
    )
    merged = (
        updates.unionByName(store.read_or_empty(PEOPLE, updates.schema))
        .groupBy("id")
        .agg(
            F.max(struct(*order_cols, *DETAILS)).alias("latest"),
            F.sum("entry_count").alias("entry_count"),
        )
    )
    return {
        PEOPLE: Replace(merged.select("id", "latest.*", "entry_count")),
        **tracking_changes,
    }
