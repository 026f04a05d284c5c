"""Identify recurring problems by clustering ticket text."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.words import ACCENTED_CHARS, UNACCENTED_CHARS, distinct_words
from ticketmill.operators.joins import salted_join
from ticketmill.plans.reports.tickets import undeleted_tickets
from ticketmill.scratch import materialize, materialize_counting

# The subject names the problem, while notes mostly describe routine work.
_SUBJECT_WEIGHT = 3

# Each word is hashed to one of _NUM_FEATURES buckets, with an integer weight up to _WEIGHT_STEPS.
_NUM_FEATURES = 2**14
_WEIGHT_STEPS = 8

_TICKETS_PER_PARTITION = 250_000


def cluster_ticket_topics(
    spark: SparkSession, data_dir: str, *, topics: int = 40, words_per_topic: int = 5
) -> DataFrame:
    """Return each ticket's topic, with the topic's ticket count and top words.

    Words from subjects and service notes are weighted, hashed into L2-normalized vectors and
    clustered with k-means. Topics are numbered from 1, largest first. A ticket that shares no word
    with any other, excluding stop words, gets a null topic.
    """
    tickets = undeleted_tickets(spark, data_dir)
    num_tickets = tickets.count()
    tokens, num_tokens = materialize_counting(
        _compute_word_weights(tickets, num_tickets)
    )
    if not num_tokens:
        return tickets.selectExpr(
            "id",
            "int(NULL) topic",
            "bigint(NULL) topic_tickets",
            "string(NULL) typical_words",
        )

    assignments = materialize(
        _assign_clusters(tokens, topics, 4 + num_tickets // _TICKETS_PER_PARTITION)
    )
    # The cluster sizes and top words each have at most ``topics`` rows.
    sizes = assignments.groupBy("cluster").agg(F.count("*").alias("topic_tickets"))
    clusters = sizes.join(
        _get_top_words(tokens.join(assignments, "id"), words_per_topic), "cluster"
    )
    ranked_clusters = clusters.selectExpr(
        "*",
        "row_number() OVER (ORDER BY topic_tickets DESC, typical_words, cluster) AS topic",
    )
    ticket_topics = assignments.join(F.broadcast(ranked_clusters), "cluster")
    return tickets.join(ticket_topics, "id", "left").select(
        "id", "topic", "topic_tickets", "typical_words"
    )


def _compute_word_weights(tickets: DataFrame, num_tickets: int) -> DataFrame:
    """Return ``(id, word, weight)``, weighting each word by its document frequency.

    The weight peaks halfway between one ticket and all tickets on a log scale. Inverse document
    frequency alone would favour names, which do not help cluster tickets. Numeric tokens do not
    identify a problem either, so they get the minimum weight.
    """
    accent_map = str.maketrans(ACCENTED_CHARS, UNACCENTED_CHARS)
    stop_words = [
        w.translate(accent_map)
        for w in StopWordsRemover.loadDefaultStopWords("portuguese")
    ]
    note_words = distinct_words("service_detail")
    tokens = materialize(
        tickets.selectExpr(
            "id", "service_detail", f"{distinct_words('subject')} AS named"
        )
        .selectExpr(
            "id",
            "named",
            f"posexplode(array_union(named, {note_words})) AS (place, word)",
        )
        .filter(~F.col("word").isin(stop_words))
        .selectExpr(
            "id", "word", f"if(place < size(named), {_SUBJECT_WEIGHT}, 1) AS emphasis"
        )
    )
    log_doc_freq = f"ln(count) / ln({num_tickets + 1})"
    max_weight = f"if(word RLIKE '^[0-9]+$', 1, {_WEIGHT_STEPS})"
    weight_expr = (
        f"int(ceil({max_weight} * 4 * {log_doc_freq} * (1 - {log_doc_freq}))) AS worth"
    )
    vocabulary = (
        tokens.groupBy("word")
        .count()
        .selectExpr("word", weight_expr)
        .filter("worth > 0")
    )
    weighted_tokens = salted_join(tokens, vocabulary, ["word"], "id")
    return weighted_tokens.selectExpr("id", "word", "emphasis * worth AS weight")


def _assign_clusters(tokens: DataFrame, topics: int, num_partitions: int) -> DataFrame:
    """Run k-means and return ``(id, cluster)`` for each ticket in the weighted ``tokens``."""
    repeated = "transform(collect_list(struct(word, weight)), u -> array_repeat(u.word, u.weight))"
    terms = tokens.groupBy("id").agg(F.expr(f"flatten({repeated}) AS terms"))
    hashed = HashingTF(
        inputCol="terms", outputCol="sums", numFeatures=_NUM_FEATURES
    ).transform(terms)
    vectors = Normalizer(inputCol="sums", outputCol="features").transform(hashed)
    vectors = materialize(vectors.select("id", "features"))
    # K-means samples its initial centers per partition. Repartition and sort by id so the topics
    # are deterministic regardless of input file layout and session configuration.
    repartitioned = vectors.repartition(num_partitions, "id").sortWithinPartitions("id")
    model = KMeans(k=topics, seed=1, maxIter=10).fit(repartitioned)
    return model.transform(vectors).selectExpr("id", "prediction AS cluster")


def _get_top_words(tokens: DataFrame, max_words: int) -> DataFrame:
    """Return each cluster's top words by descending weight, if above a third of its maximum."""
    window_spec = "PARTITION BY cluster ORDER BY weight DESC, word"
    word_list_expr = (
        "array_join(sort_array(collect_list(struct(place, word))).word, ', ')"
    )
    return (
        tokens.groupBy("cluster", "word")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter(f"place <= {max_words}")
        .selectExpr("*", f"first(weight) OVER ({window_spec}) AS greatest")
        .filter("3 * weight > greatest")
        .groupBy("cluster")
        .agg(F.expr(f"{word_list_expr} AS typical_words"))
    )
