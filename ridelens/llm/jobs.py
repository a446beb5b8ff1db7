"""Ready-made corpus jobs: ``job(spark, tables_root)`` over whole tables and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import (
    byte_bpe,
    fill_in_middle,
    jaccard_join,
    licenses,
    lm_scores,
    mixing,
    quality_rules,
    repeated_passages,
    sharding,
    token_counts,
    whitening,
)
from ridelens.llm.text import whole_text, words
from ridelens.sources.tables import read_table
from ridelens.workspace import materialize

N_SHARDS = 8
MAX_REPEATS = 2.0
TOKEN_LIMIT = 2048
COMPONENTS = 16


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048 tokens."""
    text = whole_text(F.col("text"))
    counted = read_table(spark, root, "documents").select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(text, token_counts.tokenizer_file()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    return encoding_digests(read_table(spark, root, "documents"))


def encoding_digests(documents: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for a documents table."""
    ranks = byte_bpe.rank_file()
    coded = documents.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License statements of every document: places of fixed phrases, all labels and a score."""
    found = read_table(spark, root, "documents").select("doc_id", licenses.scan(F.col("text")).alias("found"))
    phrases, rules = F.col("found.phrases"), F.col("found.detections")

    def joined(labels):
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    scores = F.concat(
        F.transform(rules, lambda x: x["score"]), F.transform(phrases, lambda _: F.lit(licenses.BASE_SCORE)), F.array(F.lit(0.0))
    )
    return found.select(
        "doc_id",
        "found.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.get(phrases, F.lit(0))["first"].alias("first_word"),
        F.get(phrases, F.size(phrases) - 1)["first"].alias("last_word"),
        joined(phrases["label"]).alias("base_labels"),
        joined(F.concat(phrases["label"], rules["label"])).alias("labels"),
        F.array_max(scores).alias("score"),
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Put every document into one of eight shards that all carry the same source mixture."""
    text = F.col("text")
    shards = sharding.interleaved_shards(
        read_table(spark, root, "documents"),
        N_SHARDS,
        keys=["doc_id"],
        stratum=F.col("source"),
        keep={
            "size": (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long"),
            "text_crc32": F.crc32(whole_text(text).cast("binary")),
        },
    )
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def learned_rules(documents: DataFrame, labels: DataFrame) -> quality_rules.DecisionList:
    """The decision list learned from labelled documents that pass the fixed limits."""
    labelled = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rows = documents.join(labelled, "doc_id").where(~quality_rules.base_failed(F.col("stats")))
    return quality_rules.learn(rows, key="doc_id")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the verdict of fixed limits and learned rules per document."""
    documents = read_table(spark, root, "documents")
    stats = materialize(
        documents.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("stats")), "text-statistics"
    )
    rules = learned_rules(stats, read_table(spark, root, "labels"))
    failed = quality_rules.base_failed(F.col("stats"))
    return stats.select(
        "doc_id",
        *[f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & rules.keeps(F.col("stats"))).alias("kept"),
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each document as often as temperature mixing uses it, with its place in the stream."""
    mixed = mixing.mixed(
        read_table(spark, root, "documents"),
        source=F.col("source"),
        keys=["doc_id"],
        tokens=F.size(words(F.col("text"))),
        max_repeats=MAX_REPEATS,
    )
    return mixed.select("document.doc_id", "document.source", "block", "place")


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 90 % of their three-word shingles."""
    return jaccard_join.linked_components(read_table(spark, root, "documents"), n=3, percent=90)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores; a seventh of the documents, set by their id, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = lm_scores.scored(read_table(spark, root, "documents"), id_col="doc_id", text_col="text", training=~held_out)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates along the 16 leading components, scaled to variance 1.

    Entries are put on a grid of 1/64 first, which makes sums and deviations exact. Embeddings
    that are NULL or hold NULL or non-finite entries are left out, as are those whose length is not
    the usual one; so are components without variance. ``deviation`` is NULL where it exceeds a long.
    """
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    length = whitening.common_length(vectors, F.col("embedding"))
    vectors = vectors.where(whitening.usable(F.col("embedding")) & (F.size("embedding") == length))
    grid = vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    fitted = whitening.fit(grid, F.col("x"), COMPONENTS)
    if fitted is None:
        fitted = whitening.Whitening(0, [], whitening.np.zeros((0, 0)), whitening.np.zeros(0), 0.0, 0.0)
    sums = F.lit(fitted.sums).cast("array<bigint>")
    squares = F.zip_with("x", sums, lambda x, s: (x * fitted.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.lit([float(v / fitted.total_variance) for v in fitted.variances]).cast("array<double>")
    rows = grid.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode(fitted.whitened(F.col("x"))))
    return rows.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained, F.col("pos")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def rearrange_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document in its fill-in-the-middle form and of the text restored from it."""
    seed = 42
    moved = fill_in_middle.rearrange(F.col("text"), fill_in_middle.draws(seed, F.col("doc_id")))
    rows = read_table(spark, root, "documents").select("doc_id", moved.alias("moved")).select("doc_id", "moved.*")
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 or more words that an earlier one holds."""
    cleaned = repeated_passages.without_repeated_passages(read_table(spark, root, "documents"), id_col="doc_id", text_col="text")
    lengths = F.transform("removed", lambda r: r["last"] - r["first"] + 1)
    n_removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return cleaned.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
