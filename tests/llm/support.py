"""Small test corpora and shared helpers. All text is synthetic."""

import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO",
    "  leading and trailing  ",
    "a b ",
    "line one\n\nline one\r\nline one\n \n \nline one",
    "ÉCOLE école İ ß  no-break    wide　space \x85 next \x1c",
    "emoji 😀😀 中文没有空格 \x00 nul",
    "▁ literal▁ ▁marker ▁▁ x▁",
    "it's  <|endoftext|> a  <|endoftext|>b 's </s>",
    "#*$%&|<> $1 \\1",
    "again " * 70,
    "x" * 5000 + " " * 40 + "y",
]


def make_corpus(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) pairs, plus columns whose names collide with those the operators use."""
    colliding_columns = "score string, words string, fingerprint string, bucket string, row string, kind string, `a.b` string"
    padded_rows = [(*row, "s", None, "f", "b", "r", "k", "dotted") for row in rows]
    return create_df(
        spark, f"doc_id bigint, text string, {colliding_columns}", padded_rows
    ).repartition(num_partitions, "text", "doc_id")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").encode().lower().decode())


def generate_prose(seed, length, vocab_size=2000):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    word_ids = rng.choices(
        range(vocab_size), [1 / (rank + 2) for rank in range(vocab_size)], k=length
    )
    syllables = "ka lo mi ne su ta vo ri pe du".split()
    tokens = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, length, 9)
    )


def make_edge_case_rows():
    """Return rows covering the edge-case texts, a very long text, a duplicate row and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(1, 30_000), generate_prose(2, 80)],
            start=-3,
        )
    )
    return [*rows, rows[-1], (None, generate_prose(3, 60))]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def read_table_rows(input_dir, table_name, *columns):
    table = pq.read_table(
        Path(input_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def run_sql_on_documents(input_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{Path(input_dir) / 'documents.parquet'}'"
        )
        return connection.sql(sql).to_arrow_table()


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def uses_python_workers(df):
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
