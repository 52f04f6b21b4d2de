"""Jobs over the stored ``documents`` and ``embeddings`` tables: each takes (spark, data folder)."""

from __future__ import annotations

import string
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens.llm.credentials import credential_spans, span_text
from leaklens.llm.exact_copies import exact_copies, one_spaced
from leaklens.llm.language import identify_languages, learn_languages
from leaklens.llm.manifest import proofs, row_digest
from leaklens.llm.mixing import mixture
from leaklens.llm.neighbours import nearest
from leaklens.llm.packing import cut_pieces, pack
from leaklens.llm.phrases import top_collocations
from leaklens.llm.repeated_lines import without_repeated_lines
from leaklens.llm.repeated_passages import without_repeated_passages
from leaklens.llm.similar_texts import similar_texts
from leaklens.llm.token_files import read_token_files, write_token_files
from leaklens.llm.tokens import tokenizer_file
from leaklens.llm.web_pages import page_texts
from leaklens.session import new_run_path
from leaklens.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per strong kind, their digest, and all spans."""
    found = credential_spans(read_table(spark, data_dir, "documents"))

    def count(kind: int):
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(span_text(F.filter("found", lambda x: x["strong"])), 256).alias("base_sha256"),
        span_text(F.col("found")).alias("spans"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays, with a digest of the normalised text."""
    docs = read_table(spark, data_dir, "documents")
    return exact_copies(docs, carry=F.sha2(one_spaced("text"), 256)).withColumnRenamed("carried", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return mixture(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "copies"
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the tokenised file set."""
    path = new_run_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file(TOKENIZER), end_id=2)
    return read_token_files(spark, path, lambda ids: (zlib.crc32(ids),), "ids_crc32 bigint")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack(cut_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER), end_id=0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of the fit to measure it."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = learn_languages(docs.where("not held_out"))
    return identify_languages(docs, model, F.struct("doc_id", "held_out")).select("carried.*", "lang_pred", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, give or take one word."""
    return without_repeated_lines(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_texts(read_table(spark, data_dir, "documents"), words=4, percent=85)


def distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the passages of earlier documents, with a digest of it."""
    left = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def manifest_proofs(docs: DataFrame, width: int = 16) -> DataFrame:
    """The manifest of ``docs``, and a proof for each; every fifth text is checked in lower case, so its proof must fail."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    claim = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*fields, lower))
    return proofs(docs, row_digest(*fields, "text"), claim, width=width)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents with a proof for each."""
    return manifest_proofs(read_table(spark, data_dir, "documents"))


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return top_collocations(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    texts = page_texts(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
