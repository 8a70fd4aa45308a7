"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Column names used by the operators. They are added to every test table to expose name collisions.
CONFLICTING_COLUMNS = """
    block bucket component_id copies count digest document draw host keep_id kept key label node rank row salt score
    size stripe vector words wrapper
""".split()


def make_df(spark, schema, rows):
    """Build a DataFrame from rows, which may omit trailing columns, and append the ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["clash"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def documents(spark, rows):
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def generate_words(count, seed, vocabulary=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(count, seed, vocabulary=50_000):
    return " ".join(generate_words(count, seed, vocabulary))


def replace_random_words(text, edit_count, seed, vocabulary=50_000):
    """Return the text with ``edit_count`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"e{rng.randrange(vocabulary)}"
    return " ".join(words)


def split_words(text):
    """Split text into words. Splitting as bytes ensures that only ASCII whitespace acts as a delimiter."""
    return [word.decode() for word in (text or "").encode().split()]


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be a unique ID."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
