"""A training corpus from raw documents: one language, no repetitive texts, no near duplicates, packed.

Each stage takes the documents that the one before kept and returns those that it keeps, with the same
columns; the last returns where every piece lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.languages import UNDETERMINED, identify_languages, learn_languages
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.repetition import judge_repetition
from ledgerloom.llm.texts import read_table, tokenizer_path
from ledgerloom.session import work_folder

#: Least share of a text's letters that its main language must have.
MAIN_LANGUAGE = 0.5


def with_rows(docs: DataFrame) -> DataFrame:
    """Whole rows in one column, so that a verdict on a text keeps or drops its row without a join."""
    return docs.select(F.struct("*").alias("row"))


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts in which no language has half of the letters.

    Documents without any known language teach none; then every text with a letter stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(with_rows(docs), model, id_col="row", text_col="row.text")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MAIN_LANGUAGE)).select("row.*")


def keep_varied_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short texts and texts that repeat themselves too much.

    Null and empty texts are too short. Repeated rows are judged alike, so they stay or go together.
    """
    return judge_repetition(with_rows(docs), id_col="row", text_col="row.text").where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by id, of each group of near duplicates; rows without an id stay.

    Of different texts that share an id, the first by its text stays.
    """
    first = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    one = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")
    kept = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(one)
    return kept.select("row.*").unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all that is left in sequences of 4096 tokens.

    Null and empty texts take one token, their end. Repeated rows are packed like all others.
    """
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("languages", keep_clear_languages),
    ("quality", keep_varied_texts),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written, so a failure repeats one stage alone."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = work_folder(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
