"""Jobs that shred JSON people documents into rows.

A document is an array of people or a single person object. Redelivered documents are
deduplicated. The id is parsed in strict mode: an element without a 32-bit integer id is rejected,
without affecting the other elements. All other fields are parsed in lax mode and are null if
missing or of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode_outer, lower, trim

from lakeferry import people
from lakeferry.operators.json_paths import path_profile
from lakeferry.operators.json_shred import fail_on_rejects
from lakeferry.sources.scratch import scratch_scope
from lakeferry.sources.store import Replace, TableStore
from lakeferry.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people_docs")


def _read_distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _documents(spark, data_dir).select("doc_id", "doc").distinct()


def _elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.shred_people(_read_distinct_documents(spark, data_dir))


def _shred_string_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.shred_people(
        _read_distinct_documents(spark, data_dir), people.STRING_FIELDS
    )


def people_shred(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Return one typed row per person, with the skills as an array.

    Malformed documents and elements without a valid id are dropped. With ``fail_fast``, they
    fail the job instead.
    """
    elements = _elements(spark, data_dir)
    valid_people = fail_on_rejects(elements) if fail_fast else people.accepted(elements)
    return valid_people.select("doc_id", "person_no", "id", *people.DETAILS, "skills")


def people_skills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per person and skill, keeping people without skills.

    Rejects are quarantined, and names and skills that exceed the SQL length limits are reported.
    """
    store = TableStore(spark, output_dir)
    with scratch_scope(spark):
        store.commit(people.append_skills(store, _documents(spark, data_dir)))
    return store.read(people.SKILLS)


def people_strict_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records that fail strict id validation, with their JSON; return the reasons."""
    store = TableStore(spark, output_dir)
    store.commit(
        {people.QUARANTINE: Replace(people.rejected(_elements(spark, data_dir)))}
    )
    return store.read(people.QUARANTINE).drop("json_text")


def people_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names and skills that the SQL database would truncate, even if the id is invalid."""
    return people.overlong_values(_shred_string_fields(spark, data_dir))


def people_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record for each id into the people table, overwriting all columns."""
    store = TableStore(spark, output_dir)
    with scratch_scope(spark):
        store.commit(people.merge_people(store, _documents(spark, data_dir)))
    return store.read(people.PEOPLE).select(
        "id", *people.DETAILS, "doc_id", "entry_count"
    )


def people_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and distinct people per skill, ignoring case."""
    valid_people = people.accepted(_shred_string_fields(spark, data_dir))
    mentions = valid_people.select("id", explode_outer("skills").alias("skill"))
    skills = mentions.withColumn("skill", lower(trim("skill"))).filter(
        col("skill") != ""
    )
    return skills.groupBy("skill").agg(
        count("*").alias("mention_count"), count_distinct("id").alias("people_count")
    )


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values and documents per JSON path and type to help define a schema."""
    return path_profile(_read_distinct_documents(spark, data_dir), "doc")
