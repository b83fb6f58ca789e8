"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

``STAGES`` names the steps in order.  Each takes the documents that the step
before it kept and returns those that it keeps, whole and with all their
columns; the last returns the packed pieces.  A step tells rows apart by their
place in the files, so ids may be null or repeated, and it copies no texts: it
finds the numbers of the rows to drop, then reads the documents without them.
Null, empty and very long texts pass through all steps like others, unless a
step says what it does with them; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm import jobs
from tickstream.llm.decontaminate import benchmark_overlaps
from tickstream.llm.digest_index import add_documents, open_index
from tickstream.llm.near_dedup import near_duplicates
from tickstream.llm.quality import score_quality
from tickstream.session import new_work_dir

#: Rows of a file at most, as a power of two; the number of the file stands above.
ROWS_PER_FILE = 40


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written and read again, so that later steps know its size."""
    path = f"{new_work_dir(frame.sparkSession, 'corpus-step')}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class _Rows:
    """The rows of ``docs`` with a number for each that every reading gives anew."""

    def __init__(self, docs: DataFrame) -> None:
        self.columns = docs.columns
        # the columns of the documents may have any names, so they travel in a struct
        packed = [F.struct("*").alias("row"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
        try:
            placed = docs.select(*packed)
        except AnalysisException:  # not read from files as it stands
            docs = _stored(docs, "documents")
            placed = docs.select(*packed)
        name = "number"
        while name in docs.columns:
            name += "_"
        self.number = F.col(name)
        files = _stored(placed.select("file").distinct(), "files")
        files = files.select("file", F.row_number().over(Window.orderBy("file")).cast("long").alias("file_number"))
        # one row for each file, which the driver lists anyway
        found = placed.join(F.broadcast(files), "file")
        self.frame = found.select("row.*", (F.shiftleft("file_number", ROWS_PER_FILE) + F.col("place")).alias(name))

    @property
    def texts(self) -> DataFrame:
        """The texts, with the row numbers as their ids."""
        return self.frame.select(self.number.alias("doc_id"), "text")

    @property
    def ids(self) -> DataFrame:
        """The ids of the documents, with their row numbers as ``row``."""
        return self.frame.select("doc_id", self.number.alias("row"))

    def without(self, dropped: DataFrame) -> DataFrame:
        """The documents but for the rows whose numbers are the ``doc_id`` in ``dropped``."""
        numbers = _stored(dropped.select(F.col("doc_id").alias("dropped_row")).distinct(), "dropped")
        return self.frame.join(numbers, self.number == F.col("dropped_row"), "left_anti").select(*(f"`{c}`" for c in self.columns))

    def surplus(self, groups: DataFrame, group: str, first: F.Column) -> DataFrame:
        """All rows of each group but one: the one whose number ``first`` takes."""
        members = groups.select(F.col("doc_id").alias("row"), F.col(group).alias("group"))
        stay = _stored(members.join(self.ids, "row").groupBy("group").agg(first.alias("row")).select("row"), "stay")
        return members.join(stay, "row", "left_anti").select(F.col("row").alias("doc_id"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model rejects; all stay if none has a label that it could learn from."""
    rows = _Rows(docs)
    labels = rows.ids.join(spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality"), "doc_id")
    labels = _stored(labels.where("quality is not null").select(F.col("row").alias("doc_id"), "quality"), "labels")
    if labels.isEmpty():
        return docs
    return rows.without(score_quality(spark, rows.texts, labels).where(f"score < {jobs.SCORE_CUT}"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text another one repeats; the largest id stays.  Null counts as an empty text."""
    rows, folder = _Rows(docs), new_work_dir(spark, "digest-index")
    groups = add_documents(spark, open_index(spark, f"text_digests_{folder[-12:]}", folder), rows.texts).where("group_size > 1")
    return rows.without(rows.surplus(_stored(groups, "groups"), "keep_id", F.max(F.struct("doc_id", "row"))["row"]))


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group with 80 percent of their five-word shingles in common.

    Texts without words are like no other and stay.
    """
    rows = _Rows(docs)
    groups = _stored(near_duplicates(spark, rows.texts, words=5, percent=80).select("doc_id", "component_id"), "groups")
    return rows.without(rows.surplus(groups, "component_id", F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    rows = _Rows(docs)
    return rows.without(benchmark_overlaps(spark, rows.texts, spark.read.parquet(f"{root}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into token pieces and pack them into training sequences.

    ``row`` tells documents of equal ids apart.
    """
    rows = _Rows(docs)
    placed = jobs.pack_corpus(spark, rows.texts).withColumnRenamed("doc_id", "row")
    return rows.ids.join(placed, "row")


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_similar_texts),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written to the shared work folder and read again."""
    work, frame = new_work_dir(spark, "corpus"), spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, frame, root)
        kept.write.parquet(f"{work}/{number}")
        frame = spark.read.schema(kept.schema).parquet(f"{work}/{number}")
    return frame
