"""The corpus jobs over a folder of tables: each takes ``(spark, tables_folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import personal_data, secrets, spans
from tickstream.llm.decontaminate import benchmark_overlaps
from tickstream.llm.digest_index import add_documents, open_index
from tickstream.llm.languages import identify_languages, learn_languages
from tickstream.llm.near_dedup import near_duplicates
from tickstream.llm.packing import pack_pieces, token_pieces
from tickstream.llm.quality import score_quality
from tickstream.llm.token_files import read_token_files, token_digests, write_token_files
from tickstream.llm.tokens import tokenizer_path
from tickstream.llm.toxicity import score_toxicity
from tickstream.llm.warc import archive_pages
from tickstream.session import new_work_dir

#: Tokens of a training sequence, and the id put after each packed document.
SEQUENCE_TOKENS, DOCUMENT_END = 2048, 0
#: The id put after each document in token files.
FILE_DOCUMENT_END = 2
#: Score from which a text counts as good, or as toxic.
SCORE_CUT = 0.7


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def _fold(parts: int) -> F.Column:
    """A document's fold for held-out labels, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives, normalised to one gzip member per record, and read back by offset."""
    records = archive_pages(spark, _read(spark, root, "pages"), new_work_dir(spark, "archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, packed into training sequences by best fit."""
    return pack_corpus(spark, _read(spark, root, "documents"))


def pack_corpus(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Where each token piece of ``docs`` lies in the training sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS, DOCUMENT_END, keep_ids=False)
    return pack_pieces(spark, pieces, SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learnt from three quarters of the labels; the rest is held out."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    scored = score_quality(spark, docs, labels.where(_fold(4) != 2))
    return _with_prediction(scored, _fold(4) == 2)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, learnt from two thirds of the labels; the rest is held out."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    scored = score_toxicity(spark, docs, labels.where(_fold(3) != 1))
    return _with_prediction(scored, _fold(3) == 1)


def _with_prediction(scored: DataFrame, held_out: F.Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= SCORE_CUT).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the spans, and the spans."""
    return spans.summarise(secrets.find_secrets(_read(spark, root, "documents")), ("assign", "access", "hex"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its equal texts, through a new digest index."""
    folder = new_work_dir(spark, "digest-index")
    index = open_index(spark, f"text_digests_{folder[-12:]}", folder)
    return add_documents(spark, index, _read(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the spans in usual forms, and all spans."""
    found = personal_data.find_personal_data(_read(spark, root, "documents"), personal_data.learn_forms())
    return spans.summarise(found, personal_data.KINDS)


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document written to token files and read back: its place, its number of ids and their checksum."""
    folder = f"{new_work_dir(spark, 'tokens')}/files"
    write_token_files(_read(spark, root, "documents"), folder, tokenizer_path(), FILE_DOCUMENT_END)
    return token_digests(read_token_files(spark, folder))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies: 85 percent of all three-word shingles in common."""
    return near_duplicates(spark, _read(spark, root, "documents"), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also with words exchanged."""
    return benchmark_overlaps(spark, _read(spark, root, "documents"), _read(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the documents; the rest is held out."""
    docs = _read(spark, root, "documents")
    found = identify_languages(docs, *learn_languages(docs.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")
