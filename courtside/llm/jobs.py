"""One function for each job over a folder of tables: ``(spark, folder) -> DataFrame``.

Each job applies one operator to a whole table and reports its result in plain
columns.  Texts come from ``documents``; jobs that need a tokenizer take its
file from the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import bpe, decontaminate, language, model, neighbours, packing, passages, simhash, tokens, toxicity, urls, whitening
from courtside.operators.commands import new_work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The document's fold, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by profiles learned from three folds of four."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(4) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are at most 3 bits apart."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Save all documents as packed token ids, read the files back and report
    each document's place, length and checksum."""
    path = new_work_path(spark, "tokens")
    tokens.write_token_blocks(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return tokens.read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    pieces = packing.pack_sequences(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds of five."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.learn_toxicity(docs.join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they leak."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Longest fitting rule wins; hosts include their subdomains.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by URL rules and host reputation."""
    listed = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES))
    rules = spark.range(1).select(F.inline(listed))
    return urls.filter_urls(_table(spark, folder, "pages"), rules)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    found = passages.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10-probability of every document under a language model learned from
    nine folds of ten, and under word frequencies alone."""
    held_out = _fold(10) == 0
    scores = model.score_texts_of(_table(spark, folder, "documents"), ~held_out, _tokenizer("word_bpe_49k.json"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones, with
    how well the whitened fit list matches unit covariance."""
    vectors = _table(spark, folder, "embeddings")
    fit = whitening.fit_whitening(vectors)
    count, error = (fit.count, fit.identity_error) if fit else (0, 0.0)
    return whitening.whiten(vectors, fit).select(
        "vec_id", "component", F.lit(count).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", F.lit(error).alias("identity_error"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(_table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
