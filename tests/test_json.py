"""Shredding JSON. The people in these documents are made up for the tests."""

from __future__ import annotations

import datetime
import json

import pytest

from lakeferry import people
from lakeferry.functions import json_values
from lakeferry.operators.json_paths import path_profile
from lakeferry.operators.json_shred import JsonField, fail_on_rejects, shred
from lakeferry.sources.store import TableStore
from lakeferry.sources.tables import SCHEMAS
from tests.support import assert_same_rows, at, create_dataframe


def _documents(spark, *documents: tuple[int, object]):
    rows = [
        (i, at(i), doc if isinstance(doc, str) else json.dumps(doc))
        for i, doc in documents
    ]
    return create_dataframe(spark, SCHEMAS["people_docs"], rows)


def test_retains_people_without_skills_and_quarantines_rejected_json(spark):
    document = [
        {"id": 41, "info": {"name": "Ila", "surname": "Varn"}, "age": 63},
        {"id": "zz"},
        {
            "id": 77,
            "info": {"skills": ["Maps", "Hydrology"]},
            "dob": "1987-06-19T08:30:00",
        },
    ]
    store = TableStore(spark)

    for _ in range(2):
        store.commit(
            people.append_skills(store, _documents(spark, (1, document), (2, "[{")))
        )

    dob = datetime.datetime(1987, 6, 19, 8, 30)
    assert_same_rows(
        store.read(people.SKILLS),
        [
            (1, 1, 0, 41, "Ila", "Varn", 63, None, None),
            (1, 3, 1, 77, None, None, None, dob, "Maps"),
            (1, 3, 2, 77, None, None, None, dob, "Hydrology"),
        ],
    )
    assert_same_rows(
        store.read(people.QUARANTINE),
        [(1, 2, "bad_id", '{"id":"zz"}'), (2, 0, "bad_document", "[{")],
    )
    assert_same_rows(store.read(people.OVERLONG), [(1, 3, "skill", 2, "Hydrology", 9)])


def test_merge_keeps_latest_record_despite_late_and_duplicate_documents(spark):
    newer = (2, [{"id": 1, "age": 30}, {"id": 1}])
    older = (1, {"id": 1, "age": 29})
    store = TableStore(spark)

    for batch in ([newer, newer], [older, newer], [older]):
        store.commit(people.merge_people(store, _documents(spark, *batch)))

    current_df = store.read(people.PEOPLE).select("id", "age", "doc_id", "entry_count")
    assert_same_rows(current_df, [(1, None, 2, 3)])


def test_shred_supports_strict_lax_and_raw_json_fields(spark):
    fields = [
        JsonField("code", "$.site.code", strict=True),
        JsonField("shift", "$.shifts[1]", json_values.as_int),
        JsonField("shifts", "$.shifts", json_values.as_json),
    ]
    document = """[{"site": {"code": "a", "code": 7.0}, "shifts": [1, "2"]},
                   {"site": {"code": []}, "shifts": "[]"}, {"Site": {"code": "b"}}]"""

    shredded_df = shred(
        _documents(spark, (1, document)), "doc", fields, position="place"
    )

    assert_same_rows(
        shredded_df.select("place", "code", "shift", "shifts", "reason"),
        [
            (1, "7.0", 2, '[1,"2"]', None),
            (2, None, None, None, "bad_code"),
            (3, None, None, None, "missing_code"),
        ],
    )


def test_fail_on_rejects_raises_for_missing_strict_path(spark):
    def collect_ages(*records: dict) -> list:
        shredded_df = people.shred_people(_documents(spark, (1, records)))
        return [row.age for row in fail_on_rejects(shredded_df).select("age").collect()]

    assert collect_ages({"id": 1, "age": 30}, {"id": 2}) == [30, None]
    with pytest.raises(Exception, match='missing_id: {"age":31}'):
        collect_ages({"id": 1, "age": 30}, {"age": 31})


def test_path_profile_handles_deeply_nested_json(spark):
    depth = 1100
    documents = _documents(spark, (1, '{"a":' * depth + "1.5" + "}" * depth))

    paths = path_profile(documents, "doc").select("path", "json_type")

    object_paths = [("$" + ".a" * level, "object") for level in range(depth)]
    assert_same_rows(paths, [*object_paths, ("$" + ".a" * depth, "number")])
    assert "Arrow" not in paths._jdf.queryExecution().executedPlan().toString()


def test_preserves_original_number_formatting(spark):
    numbers = ["1.50", "1e3", "-0", "7", "1" * 42, "1e999", "0.1E-2"]
    skills = " , ".join([*numbers, '"a 1.0,"'])
    document = f"""[{{"id": 1, "info": {{"name": 2.0, "skills": [{skills}]}}}},
                    {{"id": 1.0, "x": [1e3]}}]"""

    person, rejected_row = people.shred_people(
        _documents(spark, (1, document))
    ).collect()

    assert (person.first_name, person.skills) == ("2.0", [*numbers, "a 1.0,"])
    assert (rejected_row.reason, rejected_row.json_text) == (
        "bad_id",
        '{"id":1.0,"x":[1e3]}',
    )


def test_large_or_deeply_nested_values_do_not_invalidate_document(spark):
    nested_array = "[" * 20_000 + '"é]"' + "]" * 20_000
    valid_values = [json.dumps("x" * 21_000_000), "9" * 1100, nested_array]
    # Synthetic, deliberately malformed JSON values.
    malformed_values = [
        nested_array.replace('"é]"', "1 2"),
        f"{nested_array}}},{nested_array}",
        "0" + "9" * 1100,
        "{1.5: 1}",
    ]
    texts = [
        f'[{{"id": 1}}, {{"id": 2, "x": {value}}}]'
        for value in valid_values + malformed_values
    ]
    texts += [f'{{"x":{nested_array}}}']

    shredded_df = people.shred_people(_documents(spark, *enumerate(texts)))

    accepted_rows = [
        (doc_id, person_id, None) for doc_id in range(3) for person_id in (1, 2)
    ]
    rejected_rows = [(doc_id, None, "bad_document") for doc_id in range(3, 7)] + [
        (7, None, "missing_id")
    ]
    assert_same_rows(
        shredded_df.select("doc_id", "id", "reason"), accepted_rows + rejected_rows
    )
    assert shredded_df.filter("doc_id = 7").first().json_text == texts[-1]


def test_duplicate_keys_use_last_value_without_changing_session_config(spark):
    text = '[{"id": 1, "x": {"id": 5}, "id" : [], "\\u0069d": 2}, {"id": 3, "a": 1, "a": 2}]'
    original_conf = spark.conf.getAll
    documents = _documents(spark, (1, text))

    ids_df = people.shred_people(documents).select("id")
    profile_df = path_profile(documents, "doc")

    assert_same_rows(ids_df, [(2,), (3,)])
    numeric_paths = [
        ("$.id", "number", 2),
        ("$.x.id", "number", 1),
        ("$.a", "number", 1),
    ]
    assert_same_rows(
        profile_df.drop("doc_count").filter("json_type != 'object'"), numeric_paths
    )
    assert spark.conf.getAll == original_conf
