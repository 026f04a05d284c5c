"""Queries that run the operators on a data directory's tables with production settings."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm import toxicity
from ticketmill.llm.block_max_search import quantize, top_k
from ticketmill.llm.fill_in_middle import fill_in_middle, restore_text
from ticketmill.llm.packing import pack
from ticketmill.llm.quality import evaluate_quality
from ticketmill.llm.repeated_passages import remove_spans, find_repeated_spans
from ticketmill.llm.sentence_pieces import encode_pieces
from ticketmill.llm.sharding import write_shards
from ticketmill.llm.simhash import group_near_duplicates
from ticketmill.llm.tasks import get_parallelism
from ticketmill.llm.token_files import read_token_files, write_token_files
from ticketmill.llm.tokenization import tokenize, resolve_tokenizer_path
from ticketmill.llm.url_filter import Rule, classify_urls
from ticketmill.llm.words import SEPARATORS
from ticketmill.operators.joins import filter_by_keys
from ticketmill.scratch import create_app_temp_dir
from ticketmill.sources.datasets import table_exists, read_table

SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
REPEAT_WORDS = 50
SHARDS = 40

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Hold out 20% of the documents from toxicity training to evaluate the classifier.
HOLDOUT_PREDICATE = "crc32(cast(string(doc_id) AS binary)) % 5 = 0"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it is one small file."""
    documents = read_table(spark, data_dir, "documents")
    parallelism = get_parallelism(documents)
    if (
        len(documents.inputFiles()) == 1
        and documents.rdd.getNumPartitions() <= parallelism
    ):
        return documents.repartition(parallelism)
    return documents


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents that ``labels`` marks as high quality and does not mark as toxic."""
    trusted = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return filter_by_keys(read_documents(spark, data_dir), trusted.select("doc_id"))


def tokenize_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with byte-level BPE, appending id 0 as the end-of-document token."""
    return tokenize(
        documents, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    model = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_pieces(
        read_documents(spark, data_dir), model, decode_again=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    path = posixpath.join(output_dir or create_app_temp_dir(spark), "tokens")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_path, end_id=2
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to its path template.

    Templates are trained on the rule results and on the optional ``url_labels`` table (``url``,
    ``bad``). Without that table, they can only generalize a rule to paths with the same structure.
    """
    has_labels = table_exists(spark, data_dir, "url_labels")
    url_labels = read_table(spark, data_dir, "url_labels") if has_labels else None
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES, url_labels)


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's position and checksum."""
    tokens = tokenize_for_training(read_documents(spark, data_dir), tokenizer_dir)
    return pack(tokens, SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``keep`` flag, using a model of the trusted texts."""
    return evaluate_quality(
        read_documents(spark, data_dir), read_trusted_documents(spark, data_dir)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five embeddings by inner product, using every 50th embedding as a query."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in spans duplicated from earlier documents, and hash the rest."""
    documents = read_documents(spark, data_dir)
    deduplicated = remove_spans(documents, find_repeated_spans(documents, REPEAT_WORDS))
    words = F.regexp_extract_all(
        F.coalesce("kept_text", F.lit("")), F.lit(f"[^{SEPARATORS}]+"), 0
    )
    return deduplicated.withColumn("kept", words).selectExpr(
        "document.doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier without the holdout labels and score every document."""
    documents = read_documents(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {HOLDOUT_PREDICATE}"
    )
    model = toxicity.train(documents, train_labels)
    return model.score(documents).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write equal-sized shards, read them back, and return each document's shard and slot."""
    path = posixpath.join(output_dir or create_app_temp_dir(spark), "shards")
    return write_shards(
        read_table(spark, data_dir, "documents"), path, SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the documents and hash the output and restored text."""
    return fill_in_middle(read_documents(spark, data_dir)).selectExpr(
        "* EXCEPT (output)",
        "sha2(output, 256) AS output_sha256",
        f"sha2({restore_text()}, 256) AS restored_sha256",
    )
