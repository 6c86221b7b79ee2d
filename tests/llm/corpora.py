"""Small synthetic corpora: generated text, deliberately corrupted copies and edge-case rows."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.tables import SCHEMAS

SYLLABLES = "ka lo mi ne su ta ri po da ve zu bé".split()


def prose(words, seed):
    """Generate text of random synthetic words, twelve per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[n : n + 12]).capitalize() + "." for n in range(0, words, 12)
    )


def junk(words, seed):
    """Generate low-quality text by applying one of three corruptions, selected by the seed."""
    clean_words = prose(words, seed).split()
    corrupted_variants = [
        [word.upper() + "!!" for word in clean_words],
        [word + "$$$" for word in clean_words],
        [word for word in clean_words[: words // 2] for _ in range(2)],
    ]
    return " ".join(corrupted_variants[seed % 3])


def make_labeled_documents(count):
    """Return ``(doc_id, text, quality)`` rows in which every fourth document is low quality."""
    return [
        (n, (prose if n % 4 else junk)(60 + n % 90, n), int(n % 4 > 0))
        for n in range(count)
    ]


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "ONE"),
    (6, "Two\u00a0words  É😀\x00\n\nTwo\u00a0words  É😀\x00\n"),
    (7, prose(80, "a")),
    (7, prose(80, "a")),
    (7, prose(70, "b")),
    (None, prose(60, "c")),
    (None, None),
    (-(2**63), prose(60_000, "d")),
    (2**63 - 1, "x" * 5000),
]


def table(spark, rows, schema):
    """Create a DataFrame through Arrow so that reading it needs no Python worker."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def documents(spark, rows):
    return table(spark, rows, "doc_id bigint, text string")


def write_tables(output_dir, **tables):
    """Write all corpus tables as Parquet. Omitted tables are empty; short rows are null-padded."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def _to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
