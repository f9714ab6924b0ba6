"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm.byte_pair import encode_column, read_ranks
from vintage.llm.jobs import TRAINING_ROWS, VOCABULARY
from vintage.llm.mixing import mix_sources
from vintage.llm.near_duplicates import near_duplicate_groups
from vintage.llm.quality import labelled_sample
from vintage.llm.repeated_text import remove_repeated_text
from vintage.llm.toxicity import fit_toxicity, score_toxicity
from vintage.sources.storage import shared_root

#: A passage of 50 words is longer than this in any language with spaces.
REPEATED_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents with a toxicity score of 0.5 or more."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    texts, marks = labelled_sample(docs, labels, "toxic", TRAINING_ROWS)
    weights = fit_toxicity([t.decode("utf-8", "ignore") for t in texts], marks)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scored = score_toxicity(docs.select(row, F.col("text")), weights, keep=("row",))
    return scored.where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Repeated ids and rows are told apart by their text, so only copies go.
    """
    key = F.concat_ws(":", F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 20, "0"), F.md5(F.coalesce("text", F.lit(""))))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(key.alias("key"), row, F.col("text"))
    groups = near_duplicate_groups(keyed, "key", words=5, similarity_percent=80)
    kept = groups.where("kept").select("key").distinct()
    return keyed.select("key", "row").join(kept.hint("shuffle_hash"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in more than one place; ``n_chars`` follows the text."""
    cut = remove_repeated_text(docs, REPEATED_BYTES)
    text = F.col("kept").cast("string")
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order of a mixture in which no source runs ahead of its weight."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    mixed = mix_sources(docs.select(row, "source", F.length("text").alias("size")), size=F.col("size"))
    return mixed.orderBy("mix_block", "mix_order").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; sorting by ``place`` gives the order of the stored ``docs``.

    Files are read in any order, so the place is taken from where a row is stored:
    the number of its part, the file (a part can have several) and the row in it.
    """
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    file = F.col("_metadata.file_name")
    part = F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long")
    place = F.struct(part.alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
    return encode_column(docs.select("doc_id", "text", place.alias("place")), tokens, keep=("doc_id", "place"))


STAGES = [
    ("toxicity filter", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder first."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
