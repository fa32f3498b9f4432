"""The training-data operators applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuline.llm import (
    bit_fingerprints,
    byte_pair_encoding,
    decontamination,
    language_classifier,
    lexicon_fingerprints,
    near_duplicates,
    quality_classifier,
    repeated_passages,
    sharding,
    vector_codes,
    web_archive,
    whitening,
)
from skuline.llm.shared_tables import stored
from skuline.session import new_run_dir, read_table


def _held_out() -> Column:
    """A quarter of all documents, chosen by id, that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; good ones score 0.7 or more."""
    documents = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels")
    model = quality_classifier.fit(documents, labels.where(~_held_out()))
    scored = quality_classifier.with_scores(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = language_classifier.fit(documents.where(~_held_out()))
    predicted = language_classifier.with_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_tokens(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text decoded from them.

    ``ranks_path`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    ranks = byte_pair_encoding.share_ranks(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    tokens = byte_pair_encoding.with_tokens(documents, ranks).select("doc_id", "tokens")
    return byte_pair_encoding.with_decoded(tokens, ranks).select(
        "doc_id",
        F.expr("octet_length(tokens.ids) div 4").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark items, and which items."""
    documents = read_table(spark, source_dir, "documents")
    spans = decontamination.contaminated_spans(documents, read_table(spark, source_dir, "benchmark"))
    counted = documents.select("doc_id", F.size(decontamination.words(F.col("text"))).cast("long").alias("n_words"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return counted.join(spans, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(decontamination.covered_words(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join(names, ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document among those that share 85 percent of their three-word runs."""
    found = near_duplicates.near_duplicate_components(read_table(spark, source_dir, "documents"), shingle_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every place of every passage of 50 or more words that documents repeat."""
    return repeated_passages.repeated_passages(read_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of nearly equal bytes."""
    placed = sharding.balanced_shards(read_table(spark, source_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and report what each capture holds."""
    path = new_run_dir(spark, "web-archives")
    pages = read_table(spark, source_dir, "pages")
    web_archive.write_archives(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), path)
    records = web_archive.read_records(spark, path)
    page = F.when(F.col("record_type") == "metadata", F.regexp_extract(F.col("payload").cast("string"), r"page-id: (-?\d+)", 1)).cast("long")
    stored_bytes, revisit = F.octet_length("payload").cast("long"), F.col("record_type") == "revisit"
    records = records.select(
        "record_type", "record_id", "concurrent_to", "refers_to", page.alias("page_id"),
        F.when(revisit, F.col("http_length")).otherwise(stored_bytes).alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
    )
    captures = stored(web_archive.assemble_captures(records), "captures").select("metadata.page_id", "response")
    referred = captures.select(F.col("response.record_id").alias("record_id"), F.col("page_id").alias("refers_to"))
    rows = captures.select("page_id", "response.payload_bytes", "response.payload_digest", "response.record_type", F.col("response.refers_to").alias("record_id"))
    revisits = rows.where("record_id is not null").join(referred, "record_id", "left").drop("record_id")
    responses = rows.where("record_id is null").withColumn("refers_to", F.lit(None).cast("long")).drop("record_id")
    return revisits.unionByName(responses).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited version and of the next document.

    The edited version ends with the start of the next document in place of its own last third."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    known = stored(lexicon_fingerprints.lexicon(documents), "lexicon")
    length = F.char_length("text")
    changed = F.floor(length / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), length - changed), F.substr("next_text", F.lit(1), changed))
    both = lexicon_fingerprints.with_next_text(documents).select("section", "doc_id", "next_id", length.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    versions = F.explode(F.array(F.struct(F.lit(False).alias("edited"), F.col("text")), F.struct(F.lit(True).alias("edited"), F.col("edited").alias("text"))))
    each = both.select("section", "doc_id", "next_id", "n_chars", versions.alias("v")).select("section", "doc_id", "next_id", "n_chars", "v.edited", "v.text", F.when(F.col("v.edited"), F.sha2(F.col("v.text").cast("binary"), 256)).alias("sha256"))
    prints = lexicon_fingerprints.fingerprints(each, known, ["section", "doc_id", "next_id", "n_chars", "edited", "sha256"], "text")
    own = prints.groupBy("section", "doc_id", "next_id", "n_chars").agg(
        F.max("sha256").alias("edited_sha256"),
        F.max(F.when(~F.col("edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("edited"), F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    own = stored(own, "fingerprints")
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return own.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        lexicon_fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        lexicon_fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding as 16 one-byte codes, with what the codes lose, alone and for all rows of its label."""
    vectors = read_table(spark, source_dir, "embeddings")
    books = vector_codes.fit(vectors)
    coded = stored(vector_codes.with_codes(vectors, books).select("vec_id", "label", "code", "error"), "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(books.text()).cast("binary"), 256).alias("codebooks_sha256"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding along the four directions of most variance, scaled to variance one.

    ``deviation`` is NULL where it exceeds the range of a long."""
    vectors = read_table(spark, source_dir, "embeddings")
    distinct = whitening.distinct_vectors(vectors)
    model = whitening.fit(distinct)
    error = whitening.identity_error(distinct, model, 4)
    whitened = whitening.with_whitened(vectors.select("vec_id", "embedding"), model, 4)
    rows = whitened.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(share) for share in model.explained()[:4]]).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def near_fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and its group among those whose fingerprints differ in at most two bits."""
    found = bit_fingerprints.near_fingerprint_documents(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
