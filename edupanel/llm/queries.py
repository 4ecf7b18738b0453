"""Jobs over the landed corpus tables, one for each operator of this package."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.llm.byte_bpe import decode_corpus, encode_corpus, read_ranks
from edupanel.llm.chat_examples import read_learned, read_turns, reply_examples
from edupanel.llm.embedding_dedup import similar_vectors
from edupanel.llm.labelled_sample import fold, labelled_sample, spread_sample
from edupanel.llm.language_id import identify_language, train_language_model
from edupanel.llm.minhash_dedup import near_duplicates
from edupanel.llm.packing import pack_documents
from edupanel.llm.periodic_runs import collapse_runs
from edupanel.llm.quality_classifier import fit_quality_model, score_quality
from edupanel.llm.quality_rules import measure_texts, order_rules, passes_all, text_rules
from edupanel.llm.sharding import balanced_shards
from edupanel.llm.source_mix import mix_sources
from edupanel.llm.toxicity import fit_toxicity_model, score_toxicity
from edupanel.llm.vector_codes import compress_vectors
from edupanel.session import materialize
from edupanel.sources.tables import read_table

#: Documents on which the cost and selectivity of quality rules are measured.
RULE_SAMPLE = 2000


def _training_labels(labels: DataFrame) -> DataFrame:
    """Labels without those of fold 0, which are for judging."""
    return labels.filter(fold("doc_id", 5) != 0)


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the labelled documents takes no part in the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train_language_model(docs.filter(fold("doc_id", 4) != 2))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_bits")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return similar_vectors(read_table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")


def _judged(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled documents takes no part in the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity_model(labelled_sample(docs, _training_labels(read_table(spark, root, "labels")), "toxic"))
    return _judged(score_toxicity(docs, model), "toxicity_score", 0.5)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in training sequences of 2048 tokens, with a checksum of each piece's ids.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    pieces = pack_documents(read_table(spark, root, "documents"), read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    return pieces.select(F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every text and the verdict of the quality rules.

    Documents of fewer than 20 words, or with over 30 % of their words in repeated passages, fail before
    any other rule is looked at.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = text_rules()
    rules = order_rules(materialize(measure_texts(spread_sample(docs, most=RULE_SAMPLE))), rules)
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    judged = measure_texts(docs).withColumn("base_failed", failed)
    return judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes_all(rules))).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled documents takes no part in the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality_model(labelled_sample(docs, _training_labels(read_table(spark, root, "labels")), "quality"))
    return _judged(score_quality(docs, model), "quality_score", 0.3)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of words."""
    return near_duplicates(read_table(spark, root, "documents"), width=2).withColumnRenamed("id", "doc_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold, read back from their text."""
    examples = reply_examples(turns)
    turns_read = F.when(F.col("is_last"), read_turns(F.col("text")))
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select("conv_id", "example", "is_last", F.length("text").alias("_chars"), turns_read.alias("_turns"), read_learned(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("_learned"))
    read = read.select("conv_id", "example", "_chars", "_learned", F.size("_turns").alias("_n"), F.sha2(F.array_join(lines, ""), 256).alias("_sha"), "is_last")
    talks = read.groupBy("conv_id").agg(
        F.max(F.when(F.col("is_last"), F.col("_n"))).cast("long").alias("n_turns"),
        F.max(F.when(F.col("is_last"), F.col("_sha"))).alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "_learned"))), lambda x: x["_learned"]), "").alias("_learned"),
        F.sum("_chars").alias("formatted_chars"),
    )
    return talks.select("conv_id", "n_turns", "turns_sha256", F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"), "formatted_chars")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size; copies of a text stay side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return balanced_shards(rows, "size", ["text_crc32", "doc_id"]).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode_corpus(encode_corpus(read_table(spark, root, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with their error, the error of all vectors of their label and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, root, "embeddings").select("vec_id", "label", "embedding"))
    codes = materialize(codes)
    of_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    joined = codes.join(of_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix half as large again as the corpus, none more than twice.

    Sources, in the order of their names and the missing one last, weigh 3, 1 and 2 in turn.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = materialize(read_table(spark, root, "documents").select("doc_id", "source", words.alias("size")))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row for each source
    weights = sizes.select("source").distinct().withColumn("weight", F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), (place - 1) % 3))
    return mix_sources(sizes, weights, share=1.5, most_epochs=2).select("doc_id", "size", "source_size", "target", "taken")


def run_digests(docs: DataFrame) -> DataFrame:
    """Repeated passages of every text: how many, the one with most periods, and digests of all of them and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    # Runs come by start and period, so the first of equals stays.
    periods = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(periods(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("_best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_best.start",
        "_best.length",
        "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
