"""Test the JSON functions against Python's ``json`` module on generated and deliberately corrupted documents."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import documents
from tallyloom.operators.records import explode_map_entries
from tallyloom.sources.schemas import BIGINT, BOOLEAN, build_schema
from tests.support import create_df, collect_sorted_rows

SCALARS = [
    None,
    True,
    False,
    0,
    -7,
    2**70,
    1.5,
    "",
    "7",
    "true",
    "é🙂",
    'a",\\:',
    '{"id": 1}',
    ' \n{"id": 2}',
    "[1]",
]
FIELD_NAMES = ["id", "done", "items", "ñ", '"', ""]
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
}


def random_value(rng, depth):
    kind = rng.choice(["scalar", "array", "object", "object"]) if depth else "scalar"
    if kind == "array":
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return random_object(rng, depth) if kind == "object" else rng.choice(SCALARS)


def random_object(rng, depth):
    return {
        name: random_value(rng, rng.randrange(depth))
        for name in rng.sample(FIELD_NAMES, rng.randrange(5))
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    pages = [
        {"items": [random_value(rng, 2) for _ in range(rng.randrange(4))]}
        for _ in range(1500)
    ]
    values = [{**random_object(rng, 2), **page} for page in pages] + [
        random_object(rng, 3) for _ in range(500)
    ]
    return [
        json.dumps(value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1]))
        for value in values
    ]


def make_numbered_df(spark, texts):
    return create_df(spark, "number int, text string", enumerate(texts))


def test_is_valid_json_matches_python_parser(spark, texts):
    def is_json_object_or_array(text):
        try:
            return isinstance(json.loads(text), dict | list)
        except ValueError:
            return False

    def corrupt_text(text):
        rng = random.Random(text)
        pos = rng.choice([len(text), rng.randrange(len(text))])
        return (
            text[:pos]
            + rng.choice(["", *"]},:\"'\\ \n0x"])
            + text[pos + rng.choice([0, 1, 999]) :]
        )

    corrupted = list(map(corrupt_text, texts))
    valid_df = make_numbered_df(spark, corrupted).filter(
        documents.is_valid_json(F.col("text"), documents.JSON_OBJECT_OR_ARRAY)
    )
    assert collect_sorted_rows(valid_df) == [
        (doc_index, text)
        for doc_index, text in enumerate(corrupted)
        if is_json_object_or_array(text)
    ]


def test_type_mismatch_nulls_only_the_affected_element_or_field(spark, texts):
    def extract_expected_fields(item):
        record = item if isinstance(item, dict) else {}
        item_id = record.get("id")
        done = record.get("done")
        return item_id if type(item_id) is int and item_id < 2**63 else None, (
            done if type(done) is bool else None
        )

    arrays = [json.loads(text).get("items") for text in texts]
    expected = [
        (doc_index, pos, *extract_expected_fields(item))
        for doc_index, items in enumerate(arrays)
        for pos, item in enumerate(items if isinstance(items, list) else [])
    ]
    items = documents.extract_records(
        F.col("text"), ["items"], build_schema(id=BIGINT, done=BOOLEAN)
    )
    actual_df = (
        make_numbered_df(spark, texts)
        .select("number", F.posexplode(items))
        .select("number", "pos", "col.*")
    )
    assert collect_sorted_rows(actual_df) == expected


def test_blanking_string_values_preserves_member_names_and_types(spark, texts):
    expected = sorted(
        (doc_index, name, JSON_TYPE_NAMES.get(type(value)))
        for doc_index, text in enumerate(texts)
        for name, value in json.loads(text).items()
    )
    members = documents.parse_json_document(
        documents.blank_string_values(F.col("text")), documents.JSON_OBJECT_TYPE
    )
    entries_df = explode_map_entries(
        make_numbered_df(spark, texts).withColumn("members", members),
        "members",
        keep=["number"],
    )
    assert (
        collect_sorted_rows(
            entries_df.withColumn("value", documents.json_type(F.col("value")))
        )
        == expected
    )
