"""Corpus preparation jobs over a folder of tables: documents, embeddings, benchmark, labels.

Each function takes (spark, data_dir) and runs one operator over its whole table with
production settings. Results hold ids, counts and digests, so that two runs can be compared
without their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortiekit.llm.chat_format import format_conversations, parse_turns, unescape
from sortiekit.llm.decontamination import contamination
from sortiekit.llm.disclosure import KINDS, find_disclosures
from sortiekit.llm.exact_dedup import exact_duplicates
from sortiekit.llm.fill_in_middle import fill_in_middle, restored_text
from sortiekit.llm.language_id import LanguageModel, fit_language_model, identify_language
from sortiekit.llm.line_dedup import deduplicate_lines
from sortiekit.llm.ngram_join import ngram_components
from sortiekit.llm.packing import pack_documents
from sortiekit.llm.storage import stored
from sortiekit.llm.token_alignment import align_tokens, group_texts, link_agreement, linked_pairs
from sortiekit.llm.token_shards import read_token_shards, write_token_shards
from sortiekit.llm.tokens import default_tokenizer
from sortiekit.llm.toxicity import fit_toxicity_model, score_toxicity
from sortiekit.llm.vector_dedup import near_duplicates
from sortiekit.session import read_table, scratch_path


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by id: no model learns from them."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates and its group."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, read back from the formatted text."""
    turns = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = format_conversations(conversations).select(
        "conv_id", turns.alias("turns"), F.array_join(trained, "").alias("loss"), F.length("formatted").alias("chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"))


def document_language_model(documents: DataFrame) -> LanguageModel:
    """A language model learnt from the documents that are not held out."""
    known = documents.where(~held_out()).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    return fit_language_model(known, known)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    documents = read_table(spark, data_dir, "documents")
    found = identify_language(documents, document_language_model(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document occur in benchmark items, in windows of ten words."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, exactly or nearly."""
    return deduplicate_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that share nine tenths of their three-word sequences."""
    return ngram_components(read_table(spark, data_dir, "documents"), ngram=3, percent=90)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document, with the places of all spans."""
    found = find_disclosures(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in KINDS), F.sha2(places(base), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    known = labels.where(~held_out()).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    found = score_toxicity(documents, fit_toxicity_model(texts, known, document_language_model(documents)))
    return found.select("doc_id", held_out().alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files in the shared scratch folder, read back from them."""
    path = scratch_path(spark, "token-files")
    write_token_shards(read_table(spark, data_dir, "documents"), path, default_tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_shards(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing_digests(read_table(spark, data_dir, "documents"))


def packing_digests(documents: DataFrame) -> DataFrame:
    pieces = pack_documents(documents, default_tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs are."""
    return alignment_digests(read_table(spark, data_dir, "documents"))


def alignment_digests(documents: DataFrame) -> DataFrame:
    aligned = align_tokens(documents, default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model"))
    written = group_texts(aligned).select("row", F.when(F.col("groups") == "", "").otherwise(
        F.sha2("groups", 256)).alias("groups_sha256"))
    sizes = aligned.select("row", F.col("id").alias("doc_id"), *((F.length(c) / 4).cast("long").alias(n) for c, n in (
        ("a", "n_a"), ("b", "n_b"), ("a_sizes", "n_groups"))))
    agreement = link_agreement(aligned, stored(linked_pairs(aligned), "linked-pairs"))
    return sizes.join(agreement, "row").join(written, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def documents_with_middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, and restored again."""
    return rearrangement_digests(read_table(spark, data_dir, "documents"))


def rearrangement_digests(documents: DataFrame) -> DataFrame:
    return fill_in_middle(documents).select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
