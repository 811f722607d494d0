"""Builders for small test corpora. All words, names and numbers in these tests are synthetic."""

import random

import duckdb

from thermogate.sources.tables import create_local_table

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Columns that collide with the operators' own columns (differing in case or type), plus one that needs quoting.
CONFLICTING_COLUMNS = {
    "Score": "string",
    "spans": "int",
    "ids": "string",
    "digest": "int",
    "node": "string",
    "key": "int",
}
CONFLICTING_COLUMNS |= {
    "_salt": "string",
    "_word": "string",
    "carried": "int",
    "kept": "map<string,int>",
    "a.b": "int",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "\0",
    "🙂 日本語 İß",
    "y" * 300_000,
    "two words " * 30_000,
]


def words(
    count,
    seed,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ru",
        "ten",
        "vos",
        "pa",
        "di",
        "nu",
        "ser",
        "bo",
        "el",
    ),
):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(count)
    ]


def random_text(count, seed, **options):
    return " ".join(words(count, seed, **options))


def documents(spark, texts, ids=None, langs=None, clashing=False):
    ids, langs = ids or range(len(texts)), langs or [None] * len(texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": None if text is None else len(text),
            "a.b": 7,
        }
        for doc_id, text, lang in zip(ids, texts, langs, strict=True)
    ]
    return create_local_table(
        spark,
        rows,
        DOCUMENTS_SCHEMA | CONFLICTING_COLUMNS if clashing else DOCUMENTS_SCHEMA,
    )


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_sql(sql, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).fetchall()


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using naive relabelling."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
