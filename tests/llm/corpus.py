"""Small test corpora. All texts, including the toxic and garbled ones, are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    ids n_tokens start length shard part rank fingerprint node component_id version spans document
    kept_text n_removed row count score fold toxic features perplexity keep host path rule verdict
    template shape own entries sketch _salt a.b`c
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words  ",
    "It's 12,5 €!\r\n\r\nÉté e\u0301 ΣΟΦΟΣ İ 日本語 \U0001f600\x00\x01 \x01 a\x01 \x1c b",
    "wide\xa0  space\u3000 \n x\x85 \u2009  y \u2581 z\u2581 \u2581\u2581q \ufffd",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>  b",
    " " * 70 + "x" + "\n" * 5,
    "ab" * 20_000,
]


def generate_text(seed, num_words, vocab_size=2000):
    """Generate sentences whose word frequencies follow a long-tailed distribution."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join("bdfgklmnpr"[int(d)] + "aeiou"[int(d) % 5] for d in str(n))
        for n in ranks
    )
    return "".join(
        word + rng.choice([" "] * 20 + [". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows(long_words=30_000):
    """Build ``(doc_id, text)`` edge cases, including a very long text, duplicates and null ids."""
    duplicate_row = (-7, generate_text(1, 80))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(2, long_words)),
        duplicate_row,
        duplicate_row,
    ]
    return [
        *rows,
        (60, generate_text(3, 70)),
        (60, generate_text(4, 70)),
        (None, generate_text(5, 70)),
        (None, None),
    ]


def create_documents_df(spark, rows, num_partitions=2):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def read_sample_texts(data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


def read_sample_labels(data_dir):
    return pq.read_table(f"{data_dir}/labels.parquet").to_pandas()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()
