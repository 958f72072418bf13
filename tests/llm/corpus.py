"""Small test corpora. All text is synthetic."""

import random
import string

import duckdb
import pyarrow.parquet as pq

from aeromart.catalog import load_reference_sql
from aeromart.sources.readers import input_path, create_local_dataframe
from tests.support import to_multiset, collect_multiset

DOCUMENTS = {"doc_id": "long", "text": "string", "lang": "string", "source": "string"}
# Column names the operators also use, included to expose name collisions.
CONFLICTING_COLUMNS = (
    "row digest key data size shard slot rank lane block position score group fingerprint "
    "component_id kept recipe parts spans length start toxic count draw _tie _row _slice _salt"
).split()


def random_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate space-separated random words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def doc(doc_id, text, lang=None, source=None):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


EDGE_CASE_DOCS = [
    doc(1, random_text(1, 80), "en", "web"),
    doc(1, random_text(1, 80), "en", "web"),
    doc(1, random_text(2, 80), "en", "books"),
    doc(2, random_text(1, 80), None, "web"),
    doc(3, None, "en", None),
    doc(4, "", "en", "web"),
    doc(5, " \t\r\n\x0b\x0c ", "de", "web"),
    doc(None, random_text(3, 60), "en", "books"),
    doc(None, random_text(3, 60), "en", "books"),
    doc(None, None),
    doc(-(2**63), "Ünï 😀 \x00 K İ  it's  ß <|endoftext|> 　x ", "de", ""),
    doc(2**63 - 1, random_text(4, 60_000), "en", "books"),
    doc(8, "a" * 3000, "en", "web"),
    doc(9, "12 + 34", "en", "web"),
]


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame, adding columns with edge-case names and types."""
    extra_schema = {name: "string" for name in CONFLICTING_COLUMNS} | {
        "tags": "map<string,int>",
        "a.b": "int",
    }
    extra_values = {name: name for name in CONFLICTING_COLUMNS} | {
        "tags": {"x": 1},
        "a.b": 1,
    }
    df = create_local_dataframe(
        spark, [row | extra_values for row in rows], DOCUMENTS | extra_schema
    )
    return df.repartition(num_partitions)


def utf8(row):
    return (row["text"] or "").encode()


def read_input_rows(data_dir, table_name="documents"):
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def assert_rows_preserved(result, docs):
    """Assert that the result has the input schema and contains only unmodified input rows."""
    assert result.dtypes == docs.dtypes
    input_rows = docs.collect()
    assert all(row in input_rows for row in result.collect())


def assert_query_matches_sql(spark, query, data_dir, table_name):
    connection = duckdb.connect()
    connection.read_parquet(input_path(data_dir, table_name)).create_view(table_name)
    expected = connection.sql(load_reference_sql(query))
    result = query(spark, data_dir)
    assert result.columns == expected.columns
    assert collect_multiset(result) == to_multiset(expected.fetchall())
