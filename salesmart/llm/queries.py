"""The corpus operators applied to whole tables with production parameters.

Each function takes (spark, tables_dir), reads the Parquet tables it needs from that
folder, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    chat_format,
    decontamination,
    html_text,
    language,
    line_dedup,
    merkle,
    near_dedup,
    packing,
    passage_dedup,
    periodic_runs,
    quality,
    top_k,
    url_filter,
)
from salesmart.session import stored

URL_RULES = (
    url_filter.UrlRule("allow", "org"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 4096 tokens."""
    return packing.pack(packing.tokenize(_table(spark, tables_dir, "documents"), tokenizer_path()))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by 4-word shingle sets that share 80 percent or more."""
    return near_dedup.group_near_duplicates(_table(spark, tables_dir, "documents"), width=4)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked, by address rules and then by links."""
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector, over whole numbers of 1/64."""
    whole = F.transform("embedding", lambda x: _floor(x.cast("double") * 64))
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return top_k.search(vectors, F.col("vec_id") % 20 == 0, k=20)


def _floor(x: Column) -> Column:
    """``floor`` that keeps NaN, infinities and numbers beyond 64 bits as doubles."""
    return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    found = decontamination.find_leaks(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["begin"])
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def _held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def _labelled(described: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and quality of the labelled documents that may be learned from."""
    labels = _table(spark, tables_dir, "labels").select(F.col("doc_id").alias("_id"), "quality")
    examples = described.where(~_held_out()).join(
        labels.distinct(), F.col("doc_id") == F.col("_id")
    ).select("statistics", "quality")
    # Read twice: once to fit models, once to choose among them.
    return stored(examples, "examples")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    described = stored(quality.with_statistics(documents), "statistics")
    model = quality.fit_quality(_labelled(described, spark, tables_dir))
    return quality.score_statistics(described, model).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatted text."""
    formatted = chat_format.format_conversations(rows)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.filter("segments", lambda s: s["loss"])
    loss = F.array_join(F.transform(learned, lambda s: chat_format.unescape(s["text"])), "")
    return formatted.withColumn("_loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand elsewhere first."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return passage_dedup.drop_repeated_passages(documents)


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that equal or resemble an earlier one."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents)


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """``documents`` without those that the quality model rejects."""
    described = quality.with_statistics(documents.select("doc_id", "text"))
    model = quality.fit_quality(_labelled(described, spark, tables_dir))
    return quality.keep_good(documents, model, LEAST_QUALITY)


def checked_manifest(documents: DataFrame) -> DataFrame:
    """Every document's place in the manifest, and whether ``text_now`` still fits it.

    ``text_now`` is the text as found today; one tree per language.
    """
    def digest(text: str) -> Column:
        return merkle.leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    rows = documents.select(
        "doc_id", "lang", digest("text").alias("leaf"), digest("text_now").alias("leaf_now")
    )
    proved = merkle.prove(rows, key="doc_id", leaf="leaf", tree="lang")
    return proved.withColumn("folded_root", merkle.folded_root(F.col("leaf_now"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the longest, and digests.

    Of equally long runs the first counts, then the one with the least period.
    """
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    lines = F.transform(
        "runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    )
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"),
        (-r["period"]).alias("shorter"), r.alias("run"),
    )))
    best = F.col("_best")
    return found.withColumn("_best", longest["run"]).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * best["length"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = language.learn(documents.where(~held_out))
    return language.predict(documents.select("doc_id", "text"), known).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
