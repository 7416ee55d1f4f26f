"""Jobs over a corpus: each reads its tables under a folder and returns its whole result."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm import quality, secrets
from tableload.llm.decontaminate import benchmark_hits
from tableload.llm.fill_in_middle import fill_in_middle, restored
from tableload.llm.license_scan import license_finder
from tableload.llm.merkle import content_digest, merkle_proofs, path_digest, root_from
from tableload.llm.near_duplicates import near_duplicates
from tableload.llm.passages import shared_passages
from tableload.llm.perspectives import rotate_perspectives
from tableload.llm.pieces import encode_pieces
from tableload.llm.sizes import small_batches
from tableload.llm.token_files import read_token_files, write_token_files
from tableload.llm.url_filter import judge_urls
from tableload.llm.vectors import near_duplicate_vectors
from tableload.sources.scratch import new_work_dir
from tableload.sources.tables import read_table

#: Documents scoring lower count as poor.
KEEP_SCORE = 0.3


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """The credentials in every document: counts of the strong kinds, a digest of them, and all spans."""
    docs = small_batches(read_table(spark, base, "documents")).select("doc_id", secrets.secret_spans("text").alias("found"))
    strong = F.filter("found", lambda s: s["kind"].isin(*secrets.STRONG_KINDS))
    counts = [_count("found", k).alias(f"n_{k}") for k in secrets.STRONG_KINDS]
    return docs.select("doc_id", *counts, F.sha2(_joined(strong), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def held_out() -> Column:
    """A fifth of the documents, by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "n_chars")
    model = quality.train_quality_model(docs, read_table(spark, base, "labels").where(~held_out()))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def token_files(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into token-id files, read them back and return each document's place and checksum.

    ``tokenizer`` is the path of a tokenizers file; by default the one for lower-case
    words in the folder that TOKENIZER_DIR names.
    """
    folder = new_work_dir(spark, "token-ids")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, base, "documents"), folder, path, end_id=2)
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def benchmark_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how many of its words repeat passages of benchmark items, and of which."""
    found = benchmark_hits(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every document the group of near copies it belongs to, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, base, "documents"), percent=85)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """For every embedding its number of close vectors, its group, and whether it is the one to keep."""
    return near_duplicate_vectors(read_table(spark, base, "embeddings"), cosine=0.9)


#: Hosts and paths decided by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to crawl each page: by rule, else by how the labelled pages of its path template fare.

    A page carries the labels of the document with its number: poor quality or toxic.
    """
    labels = read_table(spark, base, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("poor"))
    return judge_urls(read_table(spark, base, "pages"), labels, URL_RULES)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document its SentencePiece ids, their number, whether they decode to the same text, and whether the rebuilt tokenizer gives them too."""
    docs.sparkSession.sparkContext.addFile(model_file)
    model = os.path.basename(model_file)
    encoded = small_batches(docs).select("doc_id", encode_pieces("text", model).alias("piece")).select("doc_id", "piece.*")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "round_trip", "agrees", "ids")


def piece_round_trips(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again.

    ``model_file`` is by default the model in the folder that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(read_table(spark, base, "documents"), path)


def chat_perspectives(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers, with the spans to train on."""
    return rotate_perspectives(read_table(spark, base, "conversations"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of about 50 words or more that a document shares with an earlier one."""
    return shared_passages(read_table(spark, base, "documents"))


def middles_filled_in(spark: SparkSession, base: str) -> DataFrame:
    """Every document cut in three by lines and rearranged for fill-in-the-middle training, with digests of it and of the text restored from it."""
    docs = small_batches(read_table(spark, base, "documents")).select("doc_id", fill_in_middle("doc_id", "text").alias("cut"))
    return docs.select("doc_id", F.col("cut.n_units").alias("n"), "cut.form", "cut.prefix_chars", "cut.middle_chars",
                       F.sha2("cut.output", 256).alias("output_sha256"), F.sha2(restored("cut.output", "cut.form"), 256).alias("restored_sha256"))


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in a hash tree over the corpus, and a trial of it: a fifth of the texts are
    lower-cased, which the root must tell wherever it changed a letter."""
    docs = read_table(spark, base, "documents")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    digest = lambda text: content_digest("doc_id", "source", "lang", "n_chars", text)
    found = merkle_proofs(docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(tampered).alias("claimed")))
    found = found.select("row.*", "subroot", "root", path_digest("path").alias("proof_sha256"), root_from("row.claimed", "path").alias("folded_root"))
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """The licences that every document names or whose notice it carries; ``score`` is the largest share of a notice found, 1 for a phrase."""
    docs = small_batches(read_table(spark, base, "documents"))
    found = docs.select("doc_id", license_finder(docs).alias("found")).select("doc_id", "found.*")
    labels = lambda *arrays: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{a}.label") for a in arrays]))), ",")
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.word").alias("first_word"),
                        F.array_max("places.word").alias("last_word"), labels("places").alias("base_labels"), labels("places", "notices").alias("labels"), score.alias("score"))
